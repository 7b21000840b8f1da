-- uses: pack_facts
WITH stays AS (
    SELECT species_id, ifnull(arrived, wr_created)::DATE AS came,
           CASE WHEN actual_used NOTNULL THEN greatest(actual_used::DATE, came)
                WHEN shipment_id NOTNULL OR wrote_off
                THEN greatest(ifnull(wr_modified::DATE, came), came) END AS went,
           ifnull(went <= DATE '2025-06-16', false) AS has_left,
           if(has_left, went, DATE '2025-06-16') - came AS age
    FROM pack_facts WHERE bought AND came <= DATE '2025-06-16'
), ages AS (
    SELECT ages.species_id, ages.age AS age_days, count(*) AS packs_at_risk,
           count(*) FILTER (stays.age = ages.age AND has_left) AS packs_left,
           count(*) FILTER (stays.age = ages.age AND NOT has_left) AS packs_waiting
    FROM (SELECT DISTINCT species_id, age FROM stays) ages
    JOIN stays ON stays.species_id IS NOT DISTINCT FROM ages.species_id AND stays.age >= ages.age
    GROUP BY 1, 2
)
SELECT *, product(1 - packs_left / packs_at_risk) OVER (PARTITION BY species_id ORDER BY age_days)
    AS share_remaining
FROM ages
