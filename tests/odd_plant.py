"""A small plant dataset covering many edge cases. All people, IDs and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta

DEPARTMENTS = [
    ("A", "Frame Shop"),
    ("B", "Wheel & Tyre Shop"),
    ("b", "Packing"),
    ("IDLE", "Nobody Works Here"),
]

TASKS = [
    ("T1", "Frame Assembly", None),
    ("T2", "Fork Fitting", "T1 (before T3)"),
    ("T3", "Brake Lever", " T1;T1 and t2"),
    ("T10", "Brake Calibration", "T2,T3, T99"),
    ("T02", "Dérailleur Check", "(only a comment about T1)"),
    ("T14", "Packing", "T10/T02 T14"),
    ("T15", "Paint Repair", "T14, T16"),
    ("T16", "Repair Sign-Off", "T15"),
    ("X", "The Odd Job", ""),
]

EMPLOYEES = [
    (
        "E1",
        "Anna",
        "Lindqvist",
        "anna@plant.example",
        "Female",
        date(1980, 12, 31),
        "A",
    ),
    ("E2", "Anna", "Lindqvist", "anna@plant.example", "female", date(1900, 1, 1), "A"),
    ("E3", "Anne-Marie", "van der Berg, Jr.", "Anna@plant.example", None, None, "B"),
    ("e3", "Jörg", "O'Müller ", "jorg@plant.example", "Male", date(1999, 1, 1), "B"),
    ("E5", "Petra", "Peters", "petra@plant.example", "Male ", None, "b"),
    ("E6", "Иван", "Петров", "ivan@plant.example", None, date(1970, 6, 1), None),
    ("E7", "Li", "X", "li@plant.example", "", date(1971, 6, 1), "GONE"),
    ("E8", "Never", "Works", "never@plant.example", "Male", date(1972, 6, 1), ""),
    ("", "--", "??", "blank@plant.example", None, None, "A"),
]

# Covers year boundaries, a Sunday, DST transitions, weeks and months without data, and the alert lookback weeks.
DAYS = [
    *(
        date(2022, 12, 30),
        date(2023, 1, 1),
        date(2023, 1, 2),
        date(2023, 3, 12),
        date(2023, 3, 31),
        date(2023, 4, 3),
    ),
    *(date(2023, 11, 5), date(2023, 11, 30), date(2023, 12, 1), date(2023, 12, 2)),
    *(date(2023, 12, day) for day in (18, 20, 24, 25, 27, 31)),
    date(2024, 1, 1),
]

PAST_PERIODS = [
    *(
        None,
        "2023",
        "2022",
        "2023-Q1",
        "2023-Q4",
        "2023-12",
        "2023-02",
        "last_week",
        "last_month",
        "year_to_date",
    ),
    *("trailing_1", "trailing_30", "trailing_999", "prior_business_day"),
    *(
        "",
        "2023-Q5",
        "2023-13",
        "2023-1",
        "trailing_0",
        "trailing_07",
        "trailing_1000",
        "Last_Week",
        "2023\n",
        " 2023",
    ),
]
FUTURE_PERIODS = [
    None,
    "next_month",
    "next_1",
    "next_28",
    "next_0",
    "2023-12-25",
    "2023-02-30",
    "last_week",
]

PHRASES = [
    *(
        None,
        "",
        "  ",
        "E1",
        " e1 ",
        "E3",
        "anna",
        "ANNA LINDQVIST",
        "lindqvist, ana",
        "Lindquist Lindquist",
        "anne",
    ),
    *(
        "marie anne",
        "van der Berg",
        "jörg",
        "jorg",
        "Müler O",
        "Petra",
        "peter",
        "peter petra",
        "петров иван",
        "Петрв",
    ),
    *(
        "li x",
        "x",
        "anna nobody",
        "anna " * 300,
        "a" * 2000,
        "🔧",
        "b",
        "B ",
        "t14",
        "brake",
        "the brake lever task",
    ),
    *(
        "the",
        "derailleur",
        "déraileur",
        "packing",
        "the packing team",
        "wheel tyre",
        "shop",
        "BOX",
        "ghost",
        "odd job",
    ),
]

LOG_LINES = [
    "2024-01-02,08:00:00,08:30:00,08:29:59,T1,E1,B1",
    "2024-01-02,08:00:00,08:30:00,08:29:59,T1,E1,B1",
    '"2024-01-02","08:00:00.999","08:30:00","null","T14"," E1","B,""2"""',
    '2024-02-29,00:00:00,23:59:59,"",Null,E2,ÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅÅ',
    "",
    " ",
    "2023-02-29,24:00:00,8:30:00,Null,T1234567890,NULL,",
    "2024-1-02,08:60:00,08:30:60,08:30:00.,T1,E1,B1",
    "2024-01-02 ,08:00:00 ,08:30:00,n/a,T1,E1,B1",
    "2024-01-02,08:00:00,08:30:00,08:29:59,T1,E1",
    "2024-01-02,08:00:00,08:30:00,08:29:59,T1,E1,B1,",
    '2024-01-02,08:00:00,08:30:00,,T1,E1,"' + 'x""' * 5000 + '"',
    "task_date,start_time,scheduled_end_time,actual_end_time,task_id,employee_id,bike_unit_id",
]

STAGED_FILES = {
    "task_log/hall 1+2 100%.csv": [LOG_LINES[0], *LOG_LINES],
    "task_log/2024/blank_header.csv": ["", LOG_LINES[0]],
    "task_log/header_only.csv": ["task_date"],
    "employee/a.csv": [
        "header",
        "E1,Anna,Lindqvist,anna@plant.example,Female,1980-12-31,A",
        "E2,Anna,Overruled,anna@plant.example,,,A",
        "E9,New,First,new@plant.example,NULL,1500-01-01,B",
        'E9,New,"Second, Jr.",new@plant.example,NULL,1500-01-01,B',
        "E9,New,Rejected,,NULL,1990-01-01,B",
    ],
    "employee/b.csv": [
        "header",
        "E2,Anna,Lindqvist,anna@plant.example,null,1900-01-01,A",
        "E5,Petra,Peters,p,,31.12.1990,b",
    ],
    "department/d.csv": [
        "header",
        "A,Frame Shop",
        "A,Again",
        "MAINTENANCE,Upkeep",
        "C,",
    ],
    "assembly_task/t.csv": [
        "header",
        "T1,Frame Assembly,",
        'T2,Fork,"T1, T3"',
        "T3,Brake,T1, T2",
    ],
    "payroll/p.csv": ["header", "1,2"],
    "task_log.csv": ["header", LOG_LINES[0]],
}


def _make_log_rows(rng: random.Random) -> list[tuple]:
    tasks = [task for task, _, _ in TASKS if task != "T16"] + [
        "T1",
        "T14",
        "T14",
        "t14",
        "T14 ",
        "T65",
        "",
    ]
    employees = [row[0] for row in EMPLOYEES if row[0] != "E8"] + [
        "E1",
        "E1",
        "E1",
        "E404",
    ]
    rows = []
    for _ in range(500):
        task, day = rng.choice(tasks), rng.choice(DAYS)
        start = rng.choice([0, 9_000, 28_800, 28_859, 30_000, 86_000])
        due = (start + rng.choice([60, 600])) % 86_400
        end = rng.choice(
            [
                None,
                start,
                due,
                due,
                due - 1,
                due + 1,
                (start + rng.randrange(900)) % 86_400,
            ]
        )
        if task == "T14" and day == date(2023, 12, 27):
            continue
        bike = rng.choice(
            ["", "B1", "B1", "b1"] + [f"B{number}" for number in range(40)]
        )
        rows.append(
            (
                day,
                start,
                due,
                None if task == "X" else end,
                task,
                rng.choice(employees),
                bike,
            )
        )
    return rows + rng.sample(rows, 40) + rows[:1] * 5


def _make_feed_rows(rng: random.Random, log_rows: list[tuple]) -> list[tuple]:
    executions = log_rows[:25] + [
        (date(2024, 1, 2), 3_599 + n, 4_000, None, "T1", "E1", f"N{n % 3}")
        for n in range(10)
    ]
    rows = []
    for report_id in range(90):
        day, start, due, _, task, employee, bike = rng.choice(executions)
        reported_at = datetime(2024, 1, 2, 1, 6, 40) + timedelta(
            microseconds=rng.choice([0, 0, 1, 999_999])
        )
        end = rng.choice([None, due, due + 61])
        rows.append(
            (
                report_id,
                reported_at,
                day,
                start,
                due,
                end,
                task,
                rng.choice([employee, "E3", "E6", "E404"]),
                bike,
            )
        )
    rows += rng.sample(rows, 10)
    return rng.sample(rows, len(rows))


def _make_forecast_rows(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    series_by_topic = {
        "bike_output": [None],
        "on_time_rate": [None],
        "task_duration": ["T1", "T2"],
        "dept_throughput": ["A", "B"],
    }
    rows = []
    for topic, series_ids in {**series_by_topic, "payroll": [None]}.items():
        for timestamp in rng.sample(timestamps, 3):
            for _ in range(rng.choice([1, 12])):
                value = rng.choice([0.0, 2.0, 2.0, 2.01, 7.5])
                rows.append(
                    (
                        timestamp,
                        topic,
                        rng.choice(series_ids),
                        rng.choice(DAYS[6:]),
                        value,
                        value - 1,
                        value + 3,
                    )
                )
    return rows + rng.sample(rows, 15)


def _make_request_rows(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    rows = []
    for request_id in range(500):
        topic = rng.choice(
            ["history"] * 8
            + ["bike_output", "task_duration", "dept_throughput", "payroll", None]
        )
        asked_at = rng.choice(
            timestamps
            + [
                datetime(2022, 12, 30, 9),
                datetime(2023, 3, 12, 2, 30),
                datetime(2024, 1, 1),
            ]
        )
        task = rng.choice([None, None, None, "T1", "T14", "t14", "T404", ""])
        employee = rng.choice([None, None, None, None, "E1", "E6", "E404", ""])
        dept = rng.choice([None, None, None, None, "A", "B", "GONE"])
        period = rng.choice(PAST_PERIODS if topic == "history" else FUTURE_PERIODS)
        rows.append((request_id, asked_at, topic, period, task, employee, dept))
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    log_rows = _make_log_rows(rng)
    timestamps = [
        datetime(2023, 11, 30, 23, 59, 59, 999_999),
        datetime(2023, 12, 1),
        datetime(2023, 12, 24, 8),
    ]
    timestamps.append(timestamps[-1] + timedelta(microseconds=1))
    entity_types = ["employee", "task", "department", "Task", None]
    return {
        "department": DEPARTMENTS,
        "assembly_task": TASKS,
        "employee": EMPLOYEES,
        "task_baseline": [
            ("T1", 5),
            ("T2", 0),
            ("T3", -4),
            ("T10", None),
            ("T14", 1),
            ("X", 3),
            ("T404", 9),
        ],
        "task_log": log_rows,
        "task_feed": _make_feed_rows(rng, log_rows),
        "forecast_history": _make_forecast_rows(rng, timestamps),
        "manager_request": _make_request_rows(rng, timestamps),
        "mention": [
            (n, *pair)
            for n, pair in enumerate(
                (entity_type, phrase)
                for entity_type in entity_types
                for phrase in PHRASES * 2
            )
        ],
        "entity_alias": [
            *(
                ("box", "task", "T14"),
                (" Box ", "task", "T14"),
                ("box", "department", "b"),
                ("ghost", "task", "T404"),
            ),
            *(
                ("shop", "department", "A"),
                ("shop", "department", "B"),
                ("t14", "task", "T1"),
                ("brake", "task", "T3"),
            ),
        ],
        "staged_csv": [
            (name, n, line)
            for name, lines in STAGED_FILES.items()
            for n, line in enumerate(lines, start=1)
        ],
    }
