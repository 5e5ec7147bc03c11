"""Synthetic low-cardinality tables in which nulls, duplicates, ties and boundary values frequently occur together.

All data is fictitious: email addresses use reserved domains, and the malformed files are intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from funnelrank.config import SIGNALS, TIER_1, TIERS
from tests.builders import to_epoch_seconds, hit, make_purchase, upload

CRAWLER = "crawler"

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "line\nfeed",
    "cr\rlf\r\n",
    "back\\slash",
    "é",
    "￮",
    "😀",
]
VISITORS = EDGE_CASE_IDS + [f"{i:04d}" for i in range(110)]
ACCOUNTS = [1, 1, 1, 2, 2, 3, 4, 5, 9]
CLICK_IDS = ["g1", "g2", "G1", "g3", "LEAD_SCORE_0001"]
KEYWORDS = [
    None,
    "",
    "  ",
    "boots",
    " Boots ",
    "BOOTS",
    "Écharpe",
    "écharpe",
    "\tboots",
    "雨傘",
]

# February is omitted, and most dates fall on a window boundary.
DAYS = [
    date(2017, month, day)
    for month, days in {
        1: [31],
        3: [1, 2, 12, 31],
        4: [1, 2, 8, 17, 20, 21, 30],
        5: [1, 2, 20, 21, 31],
        6: [1],
    }.items()
    for day in days
]

# The first timestamp falls in the daylight saving time gap in America/New_York.
BASE_TIMESTAMPS = [
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 4, 1),
    datetime(2017, 4, 17, 4),
    datetime(2017, 5, 1, 4),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1),
    *map(timedelta, (1, 14, 30)),
]
MICROSECOND_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 700_000)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    generator = _RandomRowGenerator(seed)
    return {
        "web_sessions": generator.with_repeats(
            [generator.session() for _ in range(900)], "exported_at"
        ),
        "tag_events": generator.with_repeats(
            [generator.event() for _ in range(1200)], "received_at"
        ),
        "scored_leads": generator.with_repeats([generator.lead() for _ in range(700)]),
        "lead_files": [
            {"file_name": f"{i}.json", "content": text}
            for i, text in enumerate(generator.file_contents())
        ],
        "crm_contacts": [generator.contact(i) for i in range(160)],
        "native_conversions": generator.with_repeats(
            [generator.native(i) for i in range(120)]
        ),
        "upload_log": generator.with_repeats([generator.upload() for _ in range(700)]),
        "keyword_costs": [generator.cost(i) for i in range(500)],
        "ad_accounts": _make_accounts(),
        "score_settings": [generator.setting(i) for i in range(70)],
    }


def _make_accounts() -> list[dict]:
    settings = {
        1: {
            "vertical": "garden",
            "conversion_action": ' Lead, "warm" å ',
            "value_multiplier": 0.35,
        },
        2: {
            "vertical": "Garden",
            "minimum_tier": TIERS[2],
            "conversion_currency": "",
            "target_roas": 0.0,
        },
        3: {
            "minimum_tier": "TIER_ONE",
            "lookback_days": 0,
            "tier_1_min_share_pct": math.nan,
            "target_roas": 4.0,
        },
        4: {
            "vertical": "garden",
            "value_multiplier": math.nan,
            "lookback_days": 2**62,
            "tier_1_max_share_pct": 20.0,
        },
        5: {
            "vertical": "(not set)",
            "value_multiplier": -1.0,
            "lookback_days": 30,
            "tier_1_min_share_pct": 0.0,
        },
        6: {"vertical": "idle"},
    }
    return [
        {"account_id": account_id, "account_slug": f"shop-{account_id}"} | overrides
        for account_id, overrides in settings.items()
    ]


class _RandomRowGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, typical_value, *edge_cases):
        return typical_value if self.random() < 0.85 else self.choice(edge_cases)

    def visitor(self) -> str | None:
        return self.one(CRAWLER, self.choice(VISITORS[:30]), self.choice(VISITORS))

    def moment(self) -> datetime:
        return (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(TIME_OFFSETS)
            + self.choice(MICROSECOND_OFFSETS)
        )

    def second(self) -> int | None:
        return self.mostly(
            to_epoch_seconds(self.moment()),
            None,
            0,
            -5,
            1,
            253402300799,
            253402300800,
            -(2**63),
            2**63 - 1,
        )

    def skus(self) -> list[str | None]:
        return [
            self.mostly(f"SKU{self.randrange(25)}", None, "", "sku1")
            for _ in range(self.one(0, 1, 1, 3))
        ]

    def with_repeats(
        self, rows: list[dict], arrival_column: str | None = None
    ) -> list[dict]:
        late_duplicates = (
            [
                row | {arrival_column: row[arrival_column] + timedelta(40)}
                for row in rows[::11]
            ]
            if arrival_column
            else []
        )
        return rows + rows[::9] + late_duplicates

    def hit(self) -> dict | None:
        action = self.mostly(
            self.one("0", "0", "2", "2", "2", "3", "5"), None, " 3", "06", "1", "6"
        )
        base_hit = hit(action, *self.skus())
        return self.mostly(
            base_hit,
            None,
            {},
            base_hit | {"product": None},
            base_hit | {"product": [None]},
        )

    def session(self) -> dict:
        day = self.choice(DAYS)
        totals = {
            "pageviews": self.one(None, 1, 2, 7),
            "timeonsite": self.mostly(self.one(None, 0, 3, 45, 61, 900), 7200, -93),
            "transactions": self.mostly(None, 0, 0, 1, 2, -1),
            "bounces": self.one(None, None, 1),
            "transactionrevenue": self.mostly(None, 5_000, 19_990_000, -1_005_000),
        }
        traffic_source = {
            "source": self.one(None, "search", "Search", "é"),
            "medium": self.one(None, "cpc", "cpc", "CPC", "(not set)", "organic"),
            "keyword": self.choice(KEYWORDS),
        }
        return {
            "fullvisitorid": self.visitor(),
            "visitid": self.mostly(self.randrange(40), None, 1, 1),
            "visitstarttime": self.mostly(
                to_epoch_seconds(self.choice(BASE_TIMESTAMPS[1:])), None, self.second()
            ),
            "session_date": day,
            "account_id": self.choice(ACCOUNTS),
            "totals": self.mostly(totals, None, {"bounces": 1}),
            "device": self.mostly(
                {"devicecategory": self.one("mobile", "desktop")}, None, {}
            ),
            "trafficsource": self.mostly(traffic_source, None),
            "hits": self.mostly(
                [self.hit() for _ in range(self.one(1, 1, 1, 2, 3, 9))], None, []
            ),
            "exported_at": datetime(day.year, day.month, day.day)
            + timedelta(self.one(1, 2, 9))
            + self.choice(MICROSECOND_OFFSETS),
        }

    def event(self) -> dict:
        candidate_params = [
            {"key": "session_id", "value": {"int_value": self.randrange(3)}},
            {
                "key": "session_id",
                "value": self.one(
                    {"int_value": 1}, {"int_value": 2}, {"string_value": "1"}, None
                ),
            },
            {
                "key": "gclid",
                "value": {
                    "string_value": self.mostly(self.choice(CLICK_IDS), "", None)
                },
            },
            {"key": "gclid", "value": {"string_value": self.choice(CLICK_IDS)}},
            self.one(None, {}, {"key": "medium", "value": {"string_value": "cpc"}}),
        ]
        event_names = (
            "session_start",
            "page_view",
            "view_item",
            "add_to_cart",
            "begin_checkout",
        )
        event_time = self.moment()
        return {
            "user_pseudo_id": self.visitor(),
            "account_id": self.one(1, 1, 2),
            "event_timestamp": event_time,
            "event_name": self.mostly(
                self.choice(event_names), "purchase", "refund", "Add_To_Cart"
            ),
            "event_params": self.mostly(
                self.sample(candidate_params, self.randrange(1, 5)), None, []
            ),
            "event_items": self.mostly(
                [{"item_id": sku} for sku in self.skus()], None, [None]
            ),
            "revenue_micros": self.one(None, None, 7_000_000),
            "device_category": self.one(None, "mobile"),
            "received_at": event_time + timedelta(self.one(0, 0, 3, 45)),
        }

    def score(self) -> float | None:
        valid_score = self.one(
            0.0, 100.0, 1.005, 0.125, 99.995, 50.0, round(self.uniform(0, 100), 3)
        )
        return self.mostly(
            valid_score, None, math.nan, math.inf, -math.inf, -0.01, 100.01, -0.0
        )

    def lead(self) -> dict:
        batch_id = self.mostly(self.randrange(-6, 12), *range(100, 140))
        tier = self.one(TIER_1, self.choice(TIERS))
        return {
            "batch_id": batch_id,
            "account_id": self.choice(ACCOUNTS),
            "run_at": self.moment(),
            "fullvisitorid": self.visitor(),
            "propensity_score": self.score(),
            "activation_tier": (
                self.mostly(tier, "", tier.lower(), f"{tier} ")
                if batch_id in (3, 4)
                else tier
            ),
            "last_visit_unixts": self.second(),
        }

    def file_contents(self) -> list[str | None]:
        def make_lead_record() -> dict:
            return {
                "fullVisitorId": self.mostly(self.visitor(), 42, ["7"], True),
                "session_count": self.mostly(3, 3.0, "3", 2**63, -(2**63), None),
                "propensity_score": self.mostly(
                    self.one(1.005, 100, 0, 2.675, 1e-7), "50", None, 101, 1e30, {}
                ),
                "activation_tier": self.one(TIER_1, self.choice(TIERS)),
                "last_visit_unixts": self.mostly(
                    self.second(), 1.5, 0.5, 253402300799.5, 1.49e9, "1490000000"
                ),
            }

        well_formed = [
            json.dumps(
                [make_lead_record() for _ in range(12)], indent=self.one(None, 2)
            )
            for _ in range(12)
        ]
        valid_fields = f'"fullVisitorId": "007", "propensity_score": 5, "activation_tier": "{TIER_1}", "last_visit_unixts": 9'
        edge_cases = [
            f'[{{{valid_fields}, "propensity_score": 6, "note": {{"a": 1, "a": 2}}}}]',
            f'[{{{valid_fields}, "fullVisitorId": null}}, {{{valid_fields}, "fullvisitorid": "other"}}]',
            f' \n[{{{valid_fields}}}, 7, null, [], "text", {json.dumps(f"{{{valid_fields}}}")}]\r\n',
            f'[{{{valid_fields}}}, {{{valid_fields}, "activation_tier": "TIER_9"}}]',
            "[]",
        ]
        malformed = [
            None,
            "",
            " \n",
            "try later",
            f"{{{valid_fields}}}",
            well_formed[0][:-9],
            f"[{{{valid_fields}}}] x",
            "[1],[2]",
            "null",
        ]
        return well_formed + edge_cases + malformed

    def contact(self, record_id: int) -> dict:
        email = f"åsa{self.randrange(150)}@shop.example"
        digits = f"555{self.randrange(150):04d}"
        return {
            "record_id": record_id,
            "fullvisitorid": self.choice(VISITORS),
            "email": self.mostly(
                self.one(email, f" {email.upper()} "),
                None,
                "",
                "unknown",
                "none@shop.example",
            ),
            "phone": self.one(
                None,
                None,
                "n/a",
                digits[:6],
                f"+{digits}",
                f"({digits[:3]}) {digits[3:]}",
            ),
            "updated_at": self.one(None, *BASE_TIMESTAMPS[:2]),
        }

    def native(self, conversion_id: int) -> dict:
        return make_purchase(
            conversion_id,
            self.moment(),
            account_id=self.choice(ACCOUNTS),
            fullvisitorid=self.mostly(self.visitor(), None, "0001"),
            gclid=self.one(None, "", "unseen", *CLICK_IDS),
            value_micros=self.one(None, 0, 25_000_000),
        )

    def upload(self) -> dict:
        row = upload(
            self.one(self.choice(CLICK_IDS), f"LEAD_SCORE_{self.visitor() or ''}"),
            self.moment(),
            upload_id=self.randrange(20),
            account_id=self.one(1, 2, 8),
            sent_at=self.moment(),
            run_mode=self.mostly("upload", "dry-run", "Upload"),
            conversion_value=self.one("9.00", "10.00", ""),
            conversion_currency=self.one("USD", "EUR"),
            status=self.one("uploaded", "uploaded", "failed", None, "Uploaded"),
            attempts=self.randrange(1, 5),
        )
        return self.mostly(row, row | {"conversion_name": 'Other, "name"'})

    def cost(self, impressions: int) -> dict:
        campaign_id = self.randrange(6)
        day = self.choice(DAYS)
        arm = (
            self.mostly(("on", "off")[campaign_id % 2], "ON", None, "on")
            if day.month == 5
            else None
        )
        return {
            "campaign_id": campaign_id,
            "account_id": self.mostly(self.choice(ACCOUNTS), *range(20, 40)),
            "report_date": day,
            "keyword": self.choice(KEYWORDS),
            "impressions": impressions,
            "ad_clicks": self.one(None, 0, 4),
            "cost_micros": self.one(None, 0, 1_250_000),
            "conversions": self.mostly(self.one(None, 0, 5, 10, 15), 30, -20),
            "experiment_arm": arm,
        }

    def setting(self, setting_id: int) -> dict:
        return {
            "setting_id": setting_id,
            "applies_to": self.mostly(
                self.one("account", "vertical", "season"), "Account"
            ),
            "target_name": self.one(None, "garden", "peak", "Peak"),
            "account_id": self.one(None, 1, 2, 9),
            "feature": self.one("scroll_depth", *SIGNALS),
            "weight": self.one(None, 0.0, 1.5, 6.0, -0.25, math.nan, math.inf),
            "cap": self.one(None, None, 0, 2, 40),
        }
