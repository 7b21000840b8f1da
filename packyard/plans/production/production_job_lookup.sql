FROM processing_work
WHERE id IN (
    SELECT processing_work_id_in FROM product
    WHERE coalesce(purchase_contract_row_id, purchase_waybill_id) NOTNULL
      AND actual_used ISNULL AND wrote_off IS NOT TRUE
)
