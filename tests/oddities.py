"""Generate a small synthetic ad account covering every kind of edge case in the input tables."""

import json
import random
from datetime import date, timedelta
from itertools import count

from tests.builders import (
    FETCHED_AT,
    Inputs,
    make_raw_row,
    date_at_offset,
    page,
    report,
    make_daily_row,
    make_snapshot_row,
)

# Launch dates around the lookback window start, the audit period, the model split and the run date.
START_DATES = [
    date(2024, 10, 27),
    date(2024, 11, 18),
    date(2025, 3, 3),
    date(2025, 3, 9),
    date(2025, 3, 24),
    date(2025, 7, 7),
    date(2025, 10, 26),
    date(2025, 11, 9),
    date(2025, 11, 21),
]
AD_NAMES = [
    None,
    "",
    "  ",
    "Untitled Ad",
    " Video K1 ",
    "VIDEO k1",
    'Crème, "final"\nvideo k',
    "水筒 🌱",
    "20% off\\a_b\t",
    *(f"Still {n}" for n in range(60)),
]
CAMPAIGNS = [("c1", "Always Testing")] * 4 + [
    ("c2", "TESTING b"),
    ("c2", "Scaling b"),
    ("c3", "Tésting"),
    (None, "testing"),
    ("", None),
]
AMOUNTS = [None, 0, 0, -3, "0.000001", "4.15", "5.81", 10, 10, 25, 30, 140]

# Synthetic, deliberately malformed input values.
INVALID_NUMBERS = [None, "", "nan", "-Inf", "1,5", "1e12"]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, " 3 ", "2e0", ".5", "5.", "-1.9", "0.0000005"]
EDGE_CASE_DATES = [None, "", "2025-02-30", "2025-11-2", "05.11.2025", "2025-11-22 "]
MALFORMED_ACTION_LISTS = [
    None,
    0,
    "none",
    {"action_type": "purchase", "value": "3"},
    "[1]",
]
MALFORMED_RESPONSES = [
    None,
    "",
    "[]",
    "7",
    "<html></html>",
    '{"data":[{"ad_id":"a',
    '{"data":[]} x',
]
ACTION_TYPES = [
    "purchase",
    "omni_PURCHASE",
    "Link_Click",
    "add_to_cart",
    "checkout_start",
    "",
    None,
]


class _AccountDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ads = {f"ad{n}": START_DATES[n % len(START_DATES)] for n in range(45)} | {
            "": START_DATES[0]
        }

    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def number(self, max_value=30):
        return self.mostly(str(self.random.randint(0, max_value)), EDGE_CASE_NUMBERS)

    def action_list(self, max_value, *extra_fields):
        actions = [
            {"action_type": self.random.choice(ACTION_TYPES)}
            | {name: self.number(max_value) for name in ("value", *extra_fields)}
            for _ in range(self.random.randint(0, 5))
        ]
        return [self.mostly(action, [None]) for action in actions]

    def loose_list(self, max_value):
        numeric_action = {"action_type": "purchase", "value": 2.5}
        actions = self.action_list(max_value, "7d_click", "1d_view")
        actions += self.mostly([], [[7], [numeric_action]], 0.2)
        return self.mostly(actions, MALFORMED_ACTION_LISTS)

    def names(self, ad_id):
        ad_rng = random.Random(ad_id)
        campaign_id, campaign_name = self.mostly(ad_rng.choice(CAMPAIGNS), CAMPAIGNS)
        return {
            "ad_name": self.mostly(ad_rng.choice(AD_NAMES[:20]), AD_NAMES, 0.02),
            "adset_id": ad_rng.choice([None, "", "s1", "s2"]),
            "adset_name": self.mostly("Set", AD_NAMES),
            "campaign_id": campaign_id,
            "campaign_name": campaign_name,
        }

    def text_fields(self):
        ad_id = self.random.choice(list(self.ads))
        report_date = date_at_offset(self.random.randint(-2, 6), self.ads[ad_id])
        return report(
            self.mostly(ad_id, [None, "new"], 0.04),
            self.mostly(report_date, EDGE_CASE_DATES, 0.04),
            self.mostly(self.number(), ["0"], 0.3),
            **{name: self.number() for name in ("impressions", "reach", "ctr")},
            **self.names(ad_id),
        )

    def json_row(self):
        action_fields = {
            "actions": self.loose_list(6),
            "action_values": self.loose_list(90),
        }
        return (
            self.text_fields()
            | action_fields
            | self.mostly({}, [{"ad_id": 730000000000000001}])
        )

    def daily(self):
        for ad_id, start_date in self.ads.items():
            num_days = self.random.choice([1, 6, 15, 40])
            for day_offset in self.random.sample(range(num_days + 4), num_days):
                yield make_daily_row(
                    ad_id,
                    date_at_offset(day_offset, start_date),
                    self.random.choice(AMOUNTS),
                    self.random.choice([None, -1, 0, 0, 0, 2, 10]),
                    self.mostly(self.random.choice(AMOUNTS), [300], 0.15),
                    impressions=self.mostly(100, [None, 0, -5]),
                    ctr=self.mostly(
                        self.random.random(), [None, float("nan"), float("inf")]
                    ),
                    raw_actions=self.mostly(
                        json.dumps(self.loose_list(6)), MALFORMED_RESPONSES
                    ),
                    raw_action_values=self.mostly(
                        json.dumps(self.loose_list(90)), MALFORMED_RESPONSES
                    ),
                    **self.names(ad_id),
                )

    def fetch_minute(self):
        """Return a minute offset in the last 25 days, occasionally just before or exactly at midnight."""
        return -self.random.randrange(25) * 1440 + self.mostly(0, [-421, -420])

    def landed(self):
        rows = [
            make_raw_row(row_id, minute=self.fetch_minute())
            | self.text_fields()
            | self.mostly({}, [{"ad_id": "ad8", "date_start": "2025-11-22"}], 0.3)
            | {"actions": self.action_list(6), "action_values": self.action_list(90)}
            | {"load_id": self.random.randint(1, 5)}
            for row_id in range(900)
        ]
        return rows + self.random.sample(rows, 60) + rows[:1] * 300

    def pages(self):
        page_ids = count()
        for pull_id in range(40):
            for attempt in range(1, self.random.choice([2, 2, 3])):
                num_pages = self.random.randint(1, 3)
                for page_no in range(1, num_pages + 1):
                    data = [
                        self.mostly(self.json_row(), [None, 5, "{}"]) for _ in range(4)
                    ]
                    next_link = (
                        "more"
                        if page_no < num_pages
                        else self.mostly("", ["more", 5, None], 0.3)
                    )
                    body = {
                        "data": self.mostly(data, MALFORMED_ACTION_LISTS),
                        "paging": {"next": next_link},
                    }
                    page_row = page(
                        next(page_ids),
                        self.mostly(
                            json.dumps(body, indent=pull_id % 2 or None),
                            MALFORMED_RESPONSES,
                        ),
                        pull_id,
                        attempt,
                        self.mostly(page_no, [1, 4]),
                        self.mostly(200, [None, 500], 0.05),
                        minute=self.random.randint(0, 2),
                    )
                    yield from [page_row] * self.mostly(1, [2, 20])

    def snapshot(self):
        edge_case_metrics = [None, float("nan"), float("inf"), -float("inf"), 1.4]
        for ad_id, start_date in (self.ads | {"retired": date(2024, 6, 3)}).items():
            monday = start_date - timedelta(start_date.weekday())
            names = self.names(ad_id)
            for cohort in sorted(
                {
                    monday,
                    self.mostly(monday, [start_date, date_at_offset(7, monday)], 0.3),
                }
            ):
                for week in self.random.sample(range(6), 3):
                    yield make_snapshot_row(
                        ad_id,
                        week,
                        cohort,
                        ad_name_at_launch=names["ad_name"],
                        campaign_name_at_launch=names["campaign_name"],
                        purchases=self.mostly(10, [None, 9], 0.3),
                        **{
                            name: self.mostly(2.5, edge_case_metrics)
                            for name in ("spend", "revenue", "roas")
                        },
                        **{
                            name: self.mostly(1, [None, 0], 0.4)
                            for name in ("hit_bucket", "hit_cum")
                        },
                    )

    def audit_lines(self):
        for line_id in range(160):
            frame_id = line_id % 8
            explicit_metrics = [
                name
                for bit, name in ((1, "purchases"), (2, "revenue"))
                if frame_id & bit
            ]
            record = self.json_row() | {
                name: self.number() for name in explicit_metrics
            }
            record_json = self.mostly(json.dumps(record), MALFORMED_RESPONSES)
            yield {"line_id": line_id, "frame_id": frame_id, "record_json": record_json}

    def requests(self):
        bounds = [
            None,
            None,
            "",
            "2020-01-01",
            "2025-03-03",
            "2025-03-04",
            "2031-01-01",
            "soon",
        ]
        patterns = [
            None,
            None,
            "",
            " ",
            "*",
            "T_ST",
            "video*K",
            "20\\%",
            "f\\\\a\\_",
            "f\\",
            "\\k",
        ]
        for request_id in range(60):
            date_filters = {
                name: self.random.choice(bounds) for name in ("since_iso", "until_iso")
            }
            name_filter = {
                self.random.choice(["campaign_like", "ad_like"]): self.random.choice(
                    patterns
                )
            }
            yield {"request_id": request_id, **date_filters, **name_filter}


def _make_load_runs():
    runs = [
        (1, "daily", date(2025, 11, 22), date(2025, 11, 22)),
        (2, "backfill", date(2020, 1, 1), date(2030, 1, 1)),
        (3, None, None, date(2025, 11, 22)),
        (4, "rolling", date(2025, 11, 22), date(2025, 11, 9)),
        (9, "daily", date(2023, 1, 1), date(2023, 1, 1)),
    ]
    columns = ("load_id", "job_kind", "since_date", "until_date")
    return [dict(zip(columns, run), started_at=FETCHED_AT) for run in runs]


def write_edge_case_inputs(inputs: Inputs, seed: int = 0, num_files: int = 3) -> Inputs:
    """Write each input table as `num_files` files, with the rows in random order."""
    generator = _AccountDataGenerator(seed)
    tables = {
        "ad_daily": generator.daily(),
        "raw_insights": generator.landed(),
        "insight_pages": generator.pages(),
        "ad_week_snapshots": generator.snapshot(),
        "audit_rows": generator.audit_lines(),
        "read_requests": generator.requests(),
        "load_runs": _make_load_runs(),
    }
    for table_name, generated_rows in tables.items():
        rows = list(generated_rows)
        generator.random.shuffle(rows)
        for file_index in range(num_files):
            inputs.land(table_name, rows[file_index::num_files])
    return inputs
