"""Synthetic tables with nulls, ties, duplicates, malformed text and a hot key on a third of rows.

Values are drawn from small pools so that otherwise rare collisions occur often.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import log_rows

TIMES = [
    None,
    datetime(2021, 5, 1),
    # This timestamp falls in a daylight saving gap in the test session's time zone.
    datetime(2024, 3, 31, 1, 30, 0, 250),
    datetime(2024, 9, 30, 23, 59, 59, 999_999),
    datetime(2024, 10, 1),
    datetime(2024, 11, 1),
    datetime(2024, 12, 24, 18),
]
DAYS = [None, date(2019, 1, 1), date(2022, 2, 28), date(2022, 3, 1), date(2030, 1, 1)]
FLAGS = [False] * 7 + [True, None]
NAMES = [None, "", " ", "Acme", "acme", "Zoë", "Ａ", "\U0001f600", 'a,"b"\r\n\\']
NUMBERS = [
    None,
    "",
    "000",
    "N/A",
    "r1",
    " R1",
    "R1\t",
    "ß1",
    "SS1",
    *[f"R{n}" for n in range(90)],
]
COUNTS = ["9", "10", " 007 ", "+5", "-1", "~", "1.5", "\t3", "3\n", "٣"]
COUNTS += ["2147483647", "2147483648"]
TYPE_CODES = [None, " ", "LTD", " LTD", "ltd", "COOP", "UNK", "HALF", "NEW"]
DATE_TEXTS = [
    *[None, "", "2022-02-30", "2022-3-1", "2022-03-01T00:00:00", "2022-03-01 24:00:00"],
    *[
        "2022-02-28",
        " 2022-03-01 ",
        "2022-03-01 00:00:00",
        "2024-03-31 01:30:00",
        "2022-03-01\n",
    ],
]
STATUSES = [*["In Review", "Approved"] * 2, "Rework", "Published", "Withdrawn"]
STATUSES += ["", "rework ", 'ô"']
PAYLOADS = [
    *[None, "", "moved?", "[]", '{"toStatus":7, "fromNode":1}', '{"toStatus":null}'],
    *[
        '{"toStatus":"Draft", "fromNode":',
        '{"toStatus":"Draft"} x',
        "{'toStatus':'Draft'}",
    ],
    *[
        '{"a":{"toStatus":"Rework"}, "fromNode":1}',
        '{"fromNode":1, "toStatus":"Rework"}',
    ],
    *[
        '{"toStatus":"Draft","toStatus":"Draft"}',
        '{"\U0001f600 no status here":1, "fromNode":2}',
    ],
]
MESSAGES = [
    *[
        "",
        "Server ready after 12 ms",
        "Server ready after 1,200 ms",
        "Stop request accepted, bye",
    ],
    *[
        f"Launch option: {option}"
        for option in ("a=1", "a=2", "b=x=y", "=", "none", "c=")
    ],
    *[
        "Application [shop] left thread [pool-12 x3] running",
        "Application [a]b] left thread [t]",
    ],
    *[
        "a.BadException: no",
        "\tat head.Frame",
        "split here ] - [x] ",
        "cr\rinside",
        "$1 \\",
    ],
]
OTHER_LINES = [
    *[
        "",
        "",
        "#",
        "# halted",
        "VM launch: pid 1",
        "VM launch:",
        " VM launch: pid 2",
        "\r",
    ],
    *[
        "\tat a.B.c(B.java:1)",
        "\tat ",
        " x.OddError",
        "Caused by: y.Root$Exception: z",
        "Error",
    ],
    *[
        "log4j:WARN no sink",
        "log4j:warn no",
        "Caused by:nothing",
        "x.NotAnExceptional: a",
    ],
    *["30-Feb-2024 10:00:00.000 INFO [t] l m", "01-Mar-2024 24:00:00.000 INFO [t] l m"],
    *[
        "01-MAR-2024 10:00:00.000 INFO [t] l m",
        "01-Mar-2024 10:00:00.000 INFO [t] torn",
    ],
    *[
        "10:00:60.000 [t] INFO l - m",
        "10:00:00.000 [t] INFO l - Server ready after 5 ms",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        **_generate_staging_tables(rng),
        **_generate_workflow_tables(rng),
        "server_log": _generate_server_log(rng),
    }
    tables["code_lists"] = _build_code_lists()
    for name, rows in tables.items():
        if name not in ("party", "mapping_details", "object_history"):
            rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return tables


def _generate_staging_tables(rng: Random) -> dict[str, list]:
    pick = rng.choice
    ids = [None, "", " 1", "ZZ1", "zz1", "a|b", *map(str, range(120))]

    def make_rows(count: int, *value_pools: list) -> list[tuple]:
        return [tuple(pick(values) for values in value_pools) for _ in range(count)]

    skewed_ids = ids + ["7"] * (len(ids) // 2)
    case_ids = [None, *range(60)]
    roles = ["CM-DATAC|", "CM-DATAA|", "CM-MTROP|", "CM-OTHER|", "|", ""]
    codes = [None, "CM-DATAC", *[pick(roles) + pick(ids[1:]) for _ in range(120)]]
    texts = [None, " ", *COUNTS, *NUMBERS[:20]]
    attr_types = [
        None,
        "CM-VATRN",
        "CM-NOEMP",
        "CM-EPMTY",
        "CM-SIC",
        "CM-PARNT",
        "cm-sic",
    ]
    id_subset = ids[:80] + ["7"] * 40
    id_types = ["COREG"] * 5 + [None]
    date_types = ["CM-INSDT"] * 5 + [None]
    similar_names = [
        f"{pick(['North', 'NORTH', 'Nörth'])}-Bakery {n % 9} Trading Ltd"
        for n in range(40)
    ]
    return {
        "person": make_rows(
            260, skewed_ids, ["B"] * 6 + ["P", "b", None], FLAGS, TIMES, TIMES
        ),
        "party": [
            (key, pick(skewed_ids), pick([3, 3, 4, 5, 6, None])) for key in range(300)
        ],
        "person_child": [
            *make_rows(
                240,
                skewed_ids,
                ["id"],
                id_types,
                NUMBERS + [None] * 30,
                NAMES,
                case_ids,
                FLAGS,
            ),
            *make_rows(
                200,
                skewed_ids,
                ["name"],
                ["DBA", "dba", "PRIM", None],
                NUMBERS,
                NAMES,
                case_ids,
                FLAGS,
            ),
            *make_rows(
                130,
                skewed_ids,
                ["case"],
                ["CM-INSOLVNCY"] * 4 + ["X"],
                NUMBERS,
                NAMES,
                case_ids,
                FLAGS,
            ),
        ],
        "person_attr": make_rows(
            900,
            id_subset,
            attr_types,
            DAYS,
            texts,
            TYPE_CODES,
            ids,
            FLAGS,
            TIMES,
            TIMES,
        ),
        "case_attr": make_rows(
            200, [*case_ids, 99], date_types, [None, 1, 2], DATE_TEXTS, FLAGS
        ),
        "ref_data": make_rows(300, codes, NAMES + [None] * 4, FLAGS, TIMES, TIMES),
        "organisation": make_rows(
            320,
            *[
                [None] * 20 + list(range(310)),
                [3, 3, 3, 4, None],
                NUMBERS,
                NAMES + similar_names,
                NAMES,
            ],
            *[
                TIMES,
                ["T", "F", None],
                texts,
                [None, -1, 0, 9, 500],
                ["PRIVATE", "OLD", None],
            ],
            *[TIMES, NAMES, NAMES, NAMES, [None, Decimal("0.00"), Decimal("-1200.50")]],
            *[NAMES, TIMES, NAMES, TIMES],
        ),
    }


def _generate_workflow_tables(rng: Random) -> dict[str, list]:
    pick = rng.choice
    ids = [None, -1, *range(40), *[7] * 20]
    names = [*NAMES, "../up", "a/b", "x" * 400]

    def make_payload() -> str | None:
        if rng.random() < 0.2:
            return pick(PAYLOADS)
        separators = pick([(", ", ":"), (", ", ":"), (",", ":"), (", ", ": ")])
        change = {
            "toStatus": pick(STATUSES),
            "fromNode": 1,
            "user": pick(["u1", "u1", "u2", None]),
        }
        return json.dumps(change, separators=separators)

    def make_timestamp() -> datetime | None:
        random_ts = datetime(2023, 12, 1) + timedelta(
            seconds=rng.uniform(0, 420 * 86_400)
        )
        return pick(TIMES) if rng.random() < 0.2 else random_ts

    return {
        "mapping_details": [
            (i, pick(ids), pick(names), *[pick(NAMES) for _ in range(5)])
            for i in range(90)
        ],
        "workflow_status": [
            (pick(ids), pick([7, 7, 7, 2, None]), pick([None, 1, 1, 1, 2, 3, 4, 5, 9]))
            for _ in range(160)
        ],
        "object_history": [
            (
                i * 30_011,
                pick(ids),
                pick([7] * 6 + [2, None]),
                pick([12] * 5 + [11, None]),
            )
            + (make_payload(), make_timestamp())
            for i in range(-20, 700)
        ]
        # Simulate a bulk update in which many changes share one timestamp.
        + [(i * 300_110 + 1, 7, 7, 12, make_payload(), TIMES[2]) for i in range(30)],
    }


def _build_code_lists() -> list[dict]:
    code_pairs = [
        ("LTD", "PRIVATE"),
        ("COOP", "MUTUAL"),
        ("COOP", "COOPERATIVE"),
        ("UNK", None),
    ]
    code_pairs += [
        ("HALF", None),
        ("HALF", "HALVED"),
        (None, "NOTHING"),
        ("7", "SECTOR"),
    ]
    scope = {"domainname": "OrganisationTypeCode", "sourcesystemname": "CCnB"}
    nodes = [
        (1, 21, 1),
        (2, 29, 1),
        (3, 21, 9),
        (4, 29, 1),
        (4, 21, 9),
        (5, 21, 1),
        (5, None, 1),
    ]
    code_lists = {
        "code_xref": [
            *[
                {**scope, "sourcecode": source, "domainreferencecode": target}
                for source, target in code_pairs
            ],
            {
                **scope,
                "sourcesystemname": "OLD",
                "sourcecode": "NEW",
                "domainreferencecode": "X",
            },
        ],
        "workflow": [{"wf_id": 1}, {"wf_id": 1}, {"wf_id": None}],
        "workflow_stage": [{"wfs_id": 21}, {"wfs_id": None}],
        "workflow_node": [
            dict(zip(("wfn_id", "node_id", "wf_id"), node)) for node in nodes
        ],
        "object_type": [
            {"object_type": "MM_MAPPING", "object_type_id": n} for n in (7, 7, None)
        ],
        "history_type": [{"historytypename": "STATUSCHANGE", "historytypeid": 12}],
    }
    return [
        {"list_name": name, **row} for name, rows in code_lists.items() for row in rows
    ]


def _generate_server_log(rng: Random) -> list[tuple]:
    pick = rng.choice

    def make_lines(count: int) -> list[str]:
        event_time, lines = (
            pick([datetime(2024, 3, 30, 22), datetime(2024, 8, 31, 20)]),
            [],
        )
        while len(lines) < count:
            event_time += timedelta(
                milliseconds=pick([0, 1, 60_000, 300_000, 300_001, -900_000, 2e6])
            )
            hour = pick([event_time.hour, (event_time.hour + 12) % 24, 0, 23])
            time_of_day = f"{hour:02d}:{event_time:%M:%S.%f}"[:-3]
            timestamp = f"{event_time:%d-%b-%Y %H:%M:%S.%f}"[:-3]
            prefix = f"{timestamp} {pick(['INFO', 'SEVERE'])} [t [1] a.b] "
            path = pick(["/apps/shop.war", "/old/shop", "mail.war.war", "/apps/"])
            start_line = f"{prefix}Installing application {path}"
            finish_line = f"{prefix}Application {path} installed in {pick(['1', '3', '9', '1,0,0'])} ms"
            lines += pick(
                [
                    *[
                        [prefix + pick(MESSAGES)],
                        [prefix + pick(MESSAGES)],
                        [start_line, finish_line],
                    ],
                    *[
                        [pick([start_line, finish_line])],
                        [f"{time_of_day} [t] WARN l - a - b"],
                    ],
                    [f"{time_of_day.replace('.', ',')} |-INFO in s[x] - "],
                    rng.choices(OTHER_LINES, k=4),
                    rng.choices(
                        ["\tat deep.Frame", "", "#", "# more"], k=pick([1, 2, 2, 25])
                    ),
                ]
            )
        return [line + pick(["\r", "\r", ""]) for line in lines]

    line_counts = {
        "hot/server.out": 1_200,
        "a b+%.log": 800,
        "_ü": 800,
        "": 600,
        "short": 1,
    }
    rows = [
        row
        for name, count in line_counts.items()
        for row in log_rows(name, make_lines(count))
    ]
    return [row for row in rows if rng.random() < 0.97] + log_rows(
        "tail", ["\tat only"] * 40
    )
