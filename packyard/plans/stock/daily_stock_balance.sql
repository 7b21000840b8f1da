-- uses: pack_facts
WITH stays AS (
    SELECT species_id, ifnull(arrived, wr_created)::DATE AS came,
           CASE WHEN actual_used NOTNULL THEN greatest(actual_used::DATE, came)
                WHEN shipment_id NOTNULL OR wrote_off
                THEN greatest(ifnull(wr_modified::DATE, came), came) END AS went,
           ifnull(volume, 0) AS m3
    FROM pack_facts WHERE bought AND came NOTNULL
), calendar AS (
    SELECT DATE '2022-01-01' + n::INTEGER AS stock_date
    FROM generate_series(0, DATE '2025-06-16' - DATE '2022-01-01') t(n)
), movements AS (
    SELECT species_id, came AS moved_on, count(*) AS entering, 0 AS leaving, sum(m3) AS m3
    FROM stays GROUP BY 1, 2
    UNION ALL
    SELECT species_id, went, 0, count(*), -sum(m3) FROM stays GROUP BY 1, 2
)
SELECT species_id, stock_date,
       sum(if(moved_on = stock_date, entering, 0))::BIGINT AS packs_in,
       sum(if(moved_on = stock_date, leaving, 0))::BIGINT AS packs_out,
       sum(if(moved_on <= stock_date, entering - leaving, 0))::BIGINT AS packs_on_hand,
       sum(if(moved_on <= stock_date, m3, 0))::DOUBLE AS m3_on_hand
FROM movements, calendar
GROUP BY ALL
