"""Declared schemas of the order system's extracts.

A contract has goods rows, a goods row has delivery lines, a line is filled by packs (`product`),
and a pack has one piece row per measured length. Timestamps have no time zone. Measures are
decimals, so sums do not depend on the order in which partitions are aggregated.
"""

TIME = "timestamp_ntz"
MM = "decimal(9,2)"
QUANTITY = "decimal(12,3)"
M3 = "decimal(15,6)"
M3_PER_METER = "decimal(9,6)"
MONEY = "decimal(12,2)"

EXTRACT_SCHEMAS = {
    "code_list": """
        id bigint, kind string, name string, article_group_id bigint, article_group string,
        article_base string, article_der string, type_id bigint
    """,
    "trade_account": "id bigint, name string",
    "trade_contract": f"""
        id bigint, number_prefix string, number int, number_full string, order_number string,
        sentdate {TIME}, direction int, archived boolean, account_id_supplier bigint,
        account_id bigint, user_id_trader_seller bigint, user_id_trader bigint,
        payment_condition_id_seller bigint, payment_condition_id bigint
    """,
    "contract_goods": f"""
        id bigint, contract_id bigint, row_number int, height {MM}, width {MM}, length_min {MM},
        length {MM}, species_id bigint, grade_id bigint, treatment_id bigint, cert_id bigint,
        article_id bigint, quality string, material_spec string, height2_fixed {MM},
        width2_fixed {MM}, height3_fixed {MM}, width3_fixed {MM}, volume_coef {M3_PER_METER},
        volume2_coef {M3_PER_METER}, volume3_coef {M3_PER_METER}, status_to_customer string
    """,
    "contract_delivery": f"""
        id bigint, contract_goods_id bigint, contract_id bigint, purchase boolean,
        delivery_number int, due {TIME}, due_seller {TIME}, meters {QUANTITY}, packs int,
        square_meters {QUANTITY}, pieces int, bundle_size int, volume {M3}, volume2 {M3},
        volume3 {M3}, volume_coef {M3_PER_METER}, length_min {MM}, length {MM},
        price_m3 {MONEY}, meter_price {MONEY}, mark string, comment string,
        marking_comments string, finished boolean, archived boolean, production_date {TIME},
        notification_time {TIME}
    """,
    "delivery_filled": f"""
        contract_delivery_id bigint, packs_done int, packs_stock int, packs_shipped int,
        meters_done {QUANTITY}, meters_stock {QUANTITY}, meters_shipped {QUANTITY},
        square_meters_done {QUANTITY}, square_meters_stock {QUANTITY},
        square_meters_shipped {QUANTITY}, pieces_done int, pieces_stock int, pieces_shipped int,
        load_meters_shipped {QUANTITY}
    """,
    "goods_invoice": f"contract_goods_id bigint, invoice_date {TIME}",
    "purchase_waybill": f"""
        id bigint, number_prefix string, number int, number_suffix string, number_seller string,
        sentdate {TIME}, arrival_date {TIME}
    """,
    "product": f"""
        id bigint, number1 string, number2 string, purchase_contract_row_id bigint,
        purchase_waybill_id bigint, species_id bigint, grade_id bigint, treatment_id bigint,
        cert_id bigint, height_purchase {MM}, width_purchase {MM}, volume {M3},
        wrote_off boolean, actual_used {TIME}, shipment_id bigint, contract_delivery_id bigint,
        contract_id bigint, bron boolean, processing_work_id_in bigint,
        processing_work_id_out bigint, processing_step_id_used bigint,
        processing_step_id_made bigint, account_id_stock bigint, done boolean, fn boolean,
        comment string, wr_created {TIME}, wr_modified {TIME}, invoice_id bigint,
        invoice_row_id bigint
    """,
    "product_piece": f"product_id bigint, length {MM}, volume {M3}, volume_purchase {M3}",
    "processing_work": f"""
        id bigint, number int, work_status_id bigint, archived boolean, description string,
        status string, finished boolean, wr_created {TIME}
    """,
    "product_log": f"""
        id bigint, product_id bigint, description string, user_id bigint, wr_created {TIME}
    """,
}

# Foreign keys used by the mart, as {table: {column: referenced table}}.
FOREIGN_KEYS = {
    "trade_contract": {
        "account_id_supplier": "trade_account",
        "account_id": "trade_account",
    },
    "contract_goods": {"contract_id": "trade_contract"},
    "contract_delivery": {"contract_goods_id": "contract_goods"},
    "delivery_filled": {"contract_delivery_id": "contract_delivery"},
    "goods_invoice": {"contract_goods_id": "contract_goods"},
    "product_piece": {"product_id": "product"},
    "product": {
        "purchase_contract_row_id": "contract_delivery",
        "contract_delivery_id": "contract_delivery",
        "purchase_waybill_id": "purchase_waybill",
        "contract_id": "trade_contract",
        "processing_work_id_in": "processing_work",
        "processing_work_id_out": "processing_work",
        "account_id_stock": "trade_account",
    },
}
