"""Generate messy extracts that satisfy only the few constraints the order system guarantees.

All values are synthetic, including the deliberately malformed text. They are sampled from small
pools so that ties, duplicates and boundary values are common.
"""

import random
from datetime import datetime, timedelta

from packyard.settings import REPORT_TIME

NULL_SHARE = 0.07
MISSING_ID = 987_654_321

TIMES = [
    *(
        REPORT_TIME - timedelta(days=days, hours=12)
        for days in (-20, -7, 0, 7, 8, 30, 31, 90, 91)
    ),
    *(REPORT_TIME + timedelta(microseconds=offset) for offset in (-1, 0, 1)),
    datetime(2021, 11, 30, 8),
    datetime(2022, 1, 3),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 1, 0, 1),
    datetime(2024, 3, 31, 3, 30),
    datetime(2024, 10, 1),
    datetime(2024, 10, 27, 3, 30),
    datetime(2025, 3, 1),
    datetime(2025, 5, 16, 12),
    datetime(2025, 6, 1),
]
NOTES = [
    "",
    " ",
    "wet",
    " wet ",
    "WET",
    "\twet\n",
    "märg\u00a0",
    "a | b",
    "it's",
    "🚚",
    "ｚ",
]
LONG_NOTE = "pikk märkus " * 250
LOG_DESCRIPTIONS = [
    *(
        f"{prefix} {number}"
        for prefix in ("Added to work", "LISATUD TÖÖSSE")
        for number in (1, 2)
    ),
    *(
        " added to work 002 ",
        "Added to work 1\n",
        "Added to work 1234567890",
        "Added to work ١",
    ),
    *(
        "Lisatud to\u0308o\u0308sse 3",
        "Removed from work 1",
        "eemaldatud tööst 9",
        "Network down",
    ),
    *("Consumed", "ÄRA KASUTATUD", "Consumed twice", "Shipped", ""),
]
CODE_KINDS = (
    "species",
    "grade",
    "treatment",
    "enum",
    "article",
    "user",
    "payment_condition",
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every extract, keyed by table name."""
    rng = random.Random(seed)

    def make_ids(size: int) -> list[int]:
        return [
            1,
            4,
            0,
            -3,
            *(5 + 3 * n + (2**33 if n % 4 == 0 else 0) for n in range(size - 4)),
        ]

    def make_fk_pool(
        parent_ids: list[int], null_fraction: float = 0.0
    ) -> list[int | None]:
        """Build a skewed foreign key pool: the first ID is about a third of the non-null entries."""
        pool = [*parent_ids, *parent_ids[:1] * (len(parent_ids) // 2), MISSING_ID]
        return pool + [None] * round(len(pool) * null_fraction / (1 - null_fraction))

    def make_skewed_pool(common_value: object, *rare_values: object) -> list[object]:
        return [common_value] * 5 * len(rare_values) + list(rare_values)

    def generate_rows(key_column: str, keys: list, **pools: list) -> list[dict]:
        def sample_value(pool: list) -> object:
            return None if rng.random() < NULL_SHARE else rng.choice(pool)

        return [
            {
                key_column: key,
                **{column: sample_value(pool) for column, pool in pools.items()},
            }
            for key in keys
        ]

    def assign_pool(columns: str, pool: list) -> dict[str, list]:
        return dict.fromkeys(columns.split(), pool)

    account_ids = make_ids(9)
    contract_ids = make_ids(24)
    goods_ids = make_ids(40)
    line_ids = make_ids(260)
    waybill_ids = make_ids(70)
    pack_ids = make_ids(1500)
    job_ids = make_ids(150)
    code_ids = make_skewed_pool(1, 2, 3, 99)
    meters = [0, -49, 0.001, 49, 400, 1000, 1200.5, 999_999_999.999]
    counts = [0, -2, 1, 3, 12, 110, 2**31 - 1]
    volumes = [0, -0.25, 0.0005, 1.234565, 4]
    lengths = [3000, 3600, 3600.2, 3600.7, 4200]
    coefficients = [0, 0.00005, 0.004, 0.003125]
    timber_pools = assign_pool("species_id grade_id treatment_id cert_id", code_ids)

    return {
        "code_list": [
            {**row, "kind": kind}
            for kind in CODE_KINDS
            for row in generate_rows(
                "id",
                [1, 2, 3],
                **assign_pool(
                    "name article_group article_base article_der",
                    [kind, f"{kind} ", ""],
                ),
                **assign_pool("article_group_id type_id", [1, 2]),
            )
        ],
        "trade_account": generate_rows(
            "id", account_ids, name=["Saw Oy", "SAW OY", " Saw Oy", "Mets AS"]
        ),
        "trade_contract": generate_rows(
            "id",
            contract_ids,
            **assign_pool("number_prefix number_full order_number", ["K-", "", "K-1"]),
            **assign_pool("account_id_supplier account_id", make_fk_pool(account_ids)),
            **assign_pool(
                "user_id_trader_seller payment_condition_id_seller", [None, 1, 99]
            ),
            **assign_pool("user_id_trader payment_condition_id", [1, 2, 3]),
            number=[1, 11, 12, -5],
            sentdate=TIMES,
            direction=[-1, 1],
            archived=make_skewed_pool(False, True),
        ),
        "contract_goods": generate_rows(
            "id",
            goods_ids,
            **timber_pools,
            **assign_pool(
                "height height2_fixed height3_fixed", make_skewed_pool(22.5, 32)
            ),
            **assign_pool(
                "width width2_fixed width3_fixed", make_skewed_pool(100, 125.49)
            ),
            **assign_pool("volume_coef volume2_coef volume3_coef", coefficients),
            **assign_pool("quality material_spec status_to_customer", NOTES),
            contract_id=make_fk_pool(contract_ids),
            row_number=[1, 2],
            length_min=[None, 3000, 3600.2],
            length=lengths,
            article_id=[1, 2, 3, 99],
        ),
        "contract_delivery": generate_rows(
            "id",
            line_ids,
            **assign_pool("due due_seller production_date notification_time", TIMES),
            **assign_pool("meters square_meters", meters),
            **assign_pool("packs pieces delivery_number", counts),
            **assign_pool("volume volume2 volume3", volumes),
            **assign_pool("length_min length", lengths),
            **assign_pool(
                "price_m3 meter_price", [0, 199.99, 200, 205.01, 210, 215, 2100]
            ),
            **assign_pool("mark comment marking_comments", [*NOTES, LONG_NOTE]),
            **assign_pool("finished archived", make_skewed_pool(False, True)),
            contract_goods_id=make_fk_pool(goods_ids),
            contract_id=make_fk_pool(contract_ids),
            purchase=[True, True, True, False],
            bundle_size=[0, 1, 8, -4],
            volume_coef=coefficients,
        ),
        "delivery_filled": generate_rows(
            "contract_delivery_id",
            [*rng.sample(line_ids, 180), MISSING_ID],
            **{
                f"{unit}_{counter}": counts if unit in ("packs", "pieces") else meters
                for unit in ("packs", "pieces", "meters", "square_meters")
                for counter in ("done", "stock", "shipped")
            },
            load_meters_shipped=[None, 50],
        ),
        "goods_invoice": generate_rows(
            "contract_goods_id",
            rng.choices(make_fk_pool(goods_ids, 0.1), k=60),
            invoice_date=TIMES,
        ),
        "purchase_waybill": generate_rows(
            "id",
            waybill_ids,
            **assign_pool("number_prefix number_suffix", ["W ", "", "/B"]),
            number=[7, 8],
            number_seller=["cmr 1", " CMR 1 ", "CMR1", "õ1", "Õ1", "", " "],
            sentdate=TIMES[2:5] + TIMES[9:14],
            arrival_date=[None] * 5 + TIMES,
        ),
        "product": generate_rows(
            "id",
            pack_ids,
            **timber_pools,
            **assign_pool("number1 number2 comment", [*NOTES, LONG_NOTE]),
            **assign_pool("wrote_off bron done fn", [False] * 12 + [True]),
            **assign_pool(
                "processing_work_id_in processing_work_id_out",
                make_fk_pool(job_ids, 0.7),
            ),
            **assign_pool("processing_step_id_used processing_step_id_made", [1, 2]),
            **assign_pool(
                "invoice_id invoice_row_id shipment_id", make_skewed_pool(None, 0, 5)
            ),
            **assign_pool("wr_created wr_modified", TIMES),
            purchase_contract_row_id=make_fk_pool(line_ids, 0.2),
            purchase_waybill_id=make_fk_pool(waybill_ids, 0.2),
            contract_delivery_id=make_fk_pool(line_ids, 0.8),
            contract_id=make_fk_pool(contract_ids, 0.7),
            account_id_stock=make_skewed_pool(1, 4, MISSING_ID),
            height_purchase=[22, 22.5, 32],
            width_purchase=[99.5, 100],
            volume=volumes,
            actual_used=make_skewed_pool(None, *TIMES),
        ),
        "product_piece": generate_rows(
            "product_id",
            rng.choices(make_fk_pool(pack_ids), k=3000),
            **assign_pool("volume volume_purchase", volumes),
            length=lengths,
        ),
        "processing_work": generate_rows(
            "id",
            job_ids,
            **assign_pool("archived finished", [False, True]),
            **assign_pool("description status", NOTES),
            number=[1, 2, 412],
            work_status_id=code_ids,
            wr_created=TIMES,
        ),
        "product_log": generate_rows(
            "id",
            make_ids(4000),
            product_id=make_fk_pool(pack_ids[:300]),
            description=LOG_DESCRIPTIONS,
            user_id=[1, 2],
            wr_created=TIMES,
        ),
    }
