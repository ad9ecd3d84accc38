"""Edge-case test data for a small retail chain. All names and corrupted text are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.building import make_sale

NAN = float("nan")
HUGE_ID = 2**62

SHOPS = [
    (-1, "Минус ТЦ"),
    (1, '!Орск ТЦ "Заря", 5'),
    (2, 'Орск ТЦ "Заря"'),
    (3, "  ОРСК\tтц заря 5"),
    (4, "Ярск\u00a0Центр"),
    (5, "   "),
    (6, ""),
    (7, "\U0001d400 wide\nsecond line"),
    (8, "Ａ full"),
    (9, "Éze"),
]

CATEGORIES = [
    (1, "PC - Гарнитуры"),
    (2, "Кино - DVD - 3D"),
    (3, "Кино"),
    (4, "Кино - DVD - 3D"),
    (5, 'кино-Blu, "Ray" '),
    (6, "Книги – Аудио"),
    (7, "- без группы"),
    (8, ""),
    (9, "Unused - Nothing"),
]

ITEMS = [
    (-1, "Back\\slash", 8),
    (1, "Тень, часть 2", 1),
    (2, "ТЕНЬ  часть-2!", 2),
    (3, " тень (часть) 2", 3),
    (4, "часть тень 2", 4),
    (5, None, 5),
    (6, None, 6),
    (7, "?!", None),
    (8, "...", 404),
    (9, 'Café "noir"\nextra', 7),
    (10, "Cafe noir extra", 1),
    (11, "long " * 3000, 1),
    (12, "LONG," * 3000, 2),
    (HUGE_ID, "", 2),
]

BAD_DATES = [
    None,
    "",
    "n/a",
    "31.02.2014",
    "29.02.2015",
    "00.00.0000",
    "01.01.0000",
    "2014-03-07",
    "07.03.14",
    " 07.03.2014",
    "07.03.2014 ",
    "07.03.2014\n",
    "07/03/2014",
    "007.03.2014",
    "٠٧.٠٣.٢٠١٤",
    "31.12.2012",
    "01.11.2015",
    "1.1.9999",
]

SALES_UPLOAD = [
    "\ufeffdate,date_block_num,shop_id,item_id,item_price,item_cnt_day\r",
    "",
    "\r",
    "01.02.2013,1,2,3,4.5,1.0",
    "01.02.2013,1,2,3,4.5,1.0",
    '"01.02.2013","1","2","3","-4","-1.0"\r',
    '"a, ""b""",,"",007,,',
    '"""",-0,-9223372036854775808,9223372036854775807,0.0,00.10',
    ",,,,,",
    "\ufeff\ufeffx,1,2,3,4,5",
    "back\\,1,2,3,4,5",
    '"' + 'x""' * 20000 + '",1,2,3,4,5',
    "x,1,2,3,4,5\r\r",
    "x,1,2,3,4",
    "x,1,2,3,4,5,",
    'x"y,1,2,3,4,5',
    '"x"y,1,2,3,4,5',
    '"x,1,2,3,4,5',
    "x,2147483648,2,3,4,5",
    "x,1,9223372036854775808,3,4,5",
    "x,1.0,2,3,4,5",
    "x,+1,2,3,4,5",
    "x, 1,2,3,4,5",
    'x,1,2,3,"4,5",5',
    "x,1,2,3,4.,5",
    "x,1,2,3,.5,5",
    "x,1,2,3,1e3,5",
    "x,1,2,3,NaN,5",
    "x,1,2,٣,4,5",
    " ",
]

CATALOG_UPLOAD = [
    "\ufeffitem_name,item_id,item_category_id",
    '"Тень, часть 2",1,1\r',
    "Changed,2,2",
    "ТЕНЬ  часть-2!,2,2",
    ",3,",
    ",5,5",
    "Named,6,6",
    '"New ""one""",100,1',
    "Newer\\,100,",
    "Too,many,100,1",
    ",101,",
    "No id,,1",
    "Big,9223372036854775808,1",
    "Bad category,4,one",
    'Open "quote,4,1',
    "",
]


def _random_sales(rng: random.Random, count: int, months: range) -> list[tuple]:
    shops = [shop for shop, _ in SHOPS] + [4, 4, 4, 4, 900, None]
    items = [item for item, _, _ in ITEMS if item != 3] + [1, 1, 1, 1, 500, None]
    prices = [8.0] * 12 + [
        16.0,
        99.5,
        0.25,
        1.0,
        0.0,
        -1.0,
        800.0,
        100000.0,
        100000.5,
        NAN,
        None,
    ]
    quantities = [1.0] * 8 + [
        2.0,
        3.0,
        0.5,
        0.0,
        -1.0,
        -2.0,
        20.0,
        21.0,
        1500.0,
        1501.0,
        NAN,
        None,
    ]
    rows = []
    for _ in range(count):
        month = rng.choice(months)
        day = rng.randint(1, 28)
        date_str, _, *rest = make_sale(
            month, *map(rng.choice, (shops, items, quantities, prices)), day
        )
        unpadded = ".".join(part.lstrip("0") for part in date_str.split("."))
        date_str = rng.choice([date_str] * 10 + [unpadded, rng.choice(BAD_DATES)])
        rows.append((date_str, rng.choice([month] * 10 + [None, 40, -3]), *rest))
    return rows + rng.choices(rows, k=count // 10)


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    sales = _random_sales(rng, 700, range(0, 9)) + _random_sales(
        rng, 2000, range(10, 34)
    )
    sales += [
        make_sale(20, 1, 20, -1.0),
        make_sale(20, 1, 20, -2.0),
        make_sale(21, 1, 21, 9999.0),
        make_sale(22, 1, 22, None, None),
    ]
    sales += [
        ("5.3.2014", 14, 1, 23, 8.0, 1.0),
        ("05.03.2014", 14, 1, 23, 8.0, 1.0),
        make_sale(33, 1, 24),
    ]
    sales += [make_sale(14, 2, 25, day=day) for day in range(1, 13)] + [
        make_sale(15, 2, 25)
    ]
    sales += [make_sale(month, 3, 26, 25.0 + month) for month in range(29, 34)]
    sales += [make_sale(month, 3, 27, price=-1.0) for month in range(34) if month != 9]

    late_sales = rng.choices(sales, k=150) + _random_sales(rng, 500, range(31, 34))
    late_sales += [
        make_sale(33, 1, 21),
        make_sale(33, 1, 21, 2.0, day=1),
        make_sale(2, 77, 88),
        make_sale(33, 1, 3, -1.0),
    ]
    rng.shuffle(late_sales)
    start = datetime(2015, 10, 1)
    feed = [
        (i, start + timedelta(hours=rng.randint(0, 900)), *row)
        for i, row in enumerate(late_sales)
    ]

    pairs = [
        (shop, item)
        for shop in (-1, 1, 2, 3, 5, 77, 900)
        for item in (1, 2, 3, 7, 8, 20, 21, 22, 26, 88, 500)
    ]
    uploads = [("sales", text) for text in SALES_UPLOAD] + [
        ("catalog", text) for text in CATALOG_UPLOAD
    ]
    return {
        "daily_sales": sales,
        "sales_feed": feed,
        "upload_lines": [
            (i, kind, f"{kind}.csv", text) for i, (kind, text) in enumerate(uploads)
        ],
        "forecast_requests": [
            (3 * i - 7, *pair) for i, pair in enumerate(pairs + [(1, 1), (1, 21)])
        ],
        "item_catalog": ITEMS,
        "item_categories": CATEGORIES,
        "shops": SHOPS,
        "name_aliases": [
            ("category", "PC ", "Кино"),
            ("category", "Кино", "Кино "),
            ("category", "ярск", "nowhere"),
            ("city", "!орск", "орск"),
            ("city", "минус", "!орск"),
        ],
        "shop_merges": [
            (1, 2),
            (2, 30),
            (30, 31),
            (31, 32),
            (32, 3),
            (4, 5),
            (5, 6),
            (6, 5),
            (7, 7),
            (77, 900),
        ],
        "excluded_pairs": [(1, 1), (1, 1), (3, 26), (77, 88)],
        "forecast_overrides": [
            (1, 1, 430.0),
            (1, 2, -5.0),
            (2, 1, NAN),
            (2, 2, 0.0),
            (1, 21, 99.0),
            (4, 1, 7.0),
        ],
    }
