"""Generate small tables of schema-valid edge cases. All data, including the malformed text, is synthetic.

A third of the rows share one symbol to simulate skew. Timestamps use coarse intervals so that they fall exactly on
window boundaries.
"""

import csv
import io
import math
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickertone.schemas import FEATURES, OHLCV, SLOTS, TABLES, TONES

HOT_SYMBOL = "^QZMX"
SYMBOLS = [
    "AAA",
    "aaa",
    " AAA ",
    "",
    "NA",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "#é",
    "\U0001f4c8",
    "\uff21",
]
OUTLETS = [None, "", "Wire", "wire"]
WORDS = ["gain", "loss", "flat", "oil", "q3", "b", "k", "na"]
EDGE_CASE_TEXTS = [
    *(None, "", " ", "NA", " NA ", "nan", "#N/A N/A"),
    *('b"', "b'", "b''", "b'gain\"", "B'gain'", "b' loss '", "b'b\"oil\"'"),
    *("\u3000b'gain'\x1f", "\x85loss\xa0", "\u200bgain", "GAIN \u0130oil K"),
    *(
        "gain\r\nloss",
        'a "quoted", gain\\',
        "~gain ",
        "b'\U0001f4c8 gain'",
        "gain_loss-q3",
    ),
    *("flat " * 512, "oil " * 511 + "gain loss", "gain " * 600, "loss " * 513),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
EDGE_CASE_DATES = [
    "",
    "2023-02-30",
    "2023-2-3",
    " 2023-02-03",
    "2023-02-03\n",
    "2023-02-03T00",
    "0000-01-01",
    "2024-02-29",
]
TRADING_DAYS = [
    day
    for offset in range(150)
    if (day := date(2023, 8, 1) + timedelta(offset)).weekday() < 5
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    generator = _TableGenerator(seed)
    for name, schema in {
        **TABLES,
        "headline_feed": {**TABLES["headline_feed"], "outlet": "string"},
    }.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        columns = [
            pa.array([row[column] for row in rows], _ARROW_TYPES.get(dtype))
            for column, dtype in schema.items()
        ]
        pq.write_table(pa.table(columns, list(schema)), output_dir / f"{name}.parquet")


class _TableGenerator(random.Random):
    def sometimes(self, probability, alternatives, default):
        return self.choice(alternatives) if self.random() < probability else default

    def numbered(self, id_column, rows):
        row_ids = self.sample(range(-50, 5 * len(rows)), len(rows))
        return [{id_column: row_id, **row} for row_id, row in zip(row_ids, rows)]

    def symbol(self):
        return self.sometimes(2 / 3, SYMBOLS, HOT_SYMBOL)

    def label(self):
        return self.sometimes(0.1, [None, 2, -1], self.randrange(2))

    def text(self):
        return self.sometimes(
            0.3,
            EDGE_CASE_TEXTS,
            " ".join(self.choices([*WORDS, "other"], k=self.randint(1, 4))),
        )

    def moment(self, day):
        midnight = datetime.combine(day, time.min, timezone.utc)
        return midnight + timedelta(
            minutes=30 * self.randrange(48),
            microseconds=self.sometimes(0.2, [-1, 1], 0),
        )

    def arrival(self, day):
        return self.moment(day + timedelta(self.sometimes(0.05, [20, 70], 0)))

    def ohlcv(self, close, edge_case_rate=0.01):
        prices = [
            close + self.choice([-1, 0, 3]),
            close + 2,
            close - self.sometimes(0.05, [-4], 2),
            close,
        ]
        volume = self.sometimes(0.03, [None, -1, 0, 2**53 + 1], self.randrange(10_000))
        return dict(
            zip(
                OHLCV,
                [
                    *(
                        self.sometimes(edge_case_rate, EDGE_CASE_NUMBERS, price)
                        for price in prices
                    ),
                    volume,
                ],
            )
        )

    def symbol_days(self):
        """Yield (symbol, day) histories of varying length with gaps and duplicates; the hot symbol has duplicates daily."""
        for symbol in [HOT_SYMBOL, *SYMBOLS]:
            start = (
                0
                if symbol == HOT_SYMBOL
                else self.choice(
                    [0, 0, 10, 60, len(TRADING_DAYS) - 10, len(TRADING_DAYS) - 1]
                )
            )
            for day in TRADING_DAYS[start:]:
                yield from [(symbol, day)] * (
                    4 if symbol == HOT_SYMBOL else self.sometimes(0.1, [0, 2], 1)
                )

    def news_days(self):
        rows = []
        for symbol, day in self.symbol_days():
            filled_slots = self.sample(SLOTS, self.choice([0, 1, 2, 3, 25]))
            headlines = {
                slot: self.text() if slot in filled_slots else None for slot in SLOTS
            }
            news_date = self.sometimes(0.05, [None, day + timedelta(1)], day)
            symbol = self.sometimes(0.01, ["UNPRICED"], symbol)
            metadata = dict(
                symbol=symbol,
                news_date=news_date,
                label=self.label(),
                received_at=self.arrival(day),
            )
            rows.append(metadata | headlines)
        undated_row = {**rows[0], "symbol": "UNDATED", "news_date": None}
        return self.numbered(
            "row_id", [*self.sample(rows, len(rows) * 2 // 3), undated_row]
        )

    def news_files(self):
        texts = ["", "\ufeff", "\r\n\n", *(self.csv_text() for _ in range(40))]
        rows = [
            dict(
                symbol=self.symbol(),
                csv_text=text,
                received_at=self.moment(TRADING_DAYS[0]),
            )
            for text in texts
        ]
        return self.numbered("file_id", rows)

    def csv_text(self):
        extra_columns = self.sample(["Note", "date", 'a,"b"', ""], self.randrange(3))
        header = ["Date", "Label", *map(str.capitalize, SLOTS), *extra_columns]
        header = self.sometimes(
            0.5,
            [self.sample(header, len(header) - self.sometimes(0.3, [1, 2], 0))],
            header,
        )
        buffer = io.StringIO()
        quoting = self.sometimes(0.3, [csv.QUOTE_ALL], csv.QUOTE_MINIMAL)
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([[]] * self.randrange(2) + [header])
        for _ in range(self.randrange(8)):
            day = self.sometimes(0.3, EDGE_CASE_DATES, self.choice(TRADING_DAYS))
            metadata = {"Date": day, "Label": self.choice([0, 1, 1.0, " 1", ""])}
            fields = [metadata.get(name, self.text()) for name in header]
            writer.writerow(
                self.sometimes(
                    0.3, [[], [""], [" "], fields[:9], [*fields, ""]], fields
                )
            )
        return self.choice(["", "\ufeff"]) + self.choice(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
        )

    def headline_feed(self):
        rows = []
        for _ in range(1500):
            published_at = self.moment(
                self.sometimes(
                    0.7,
                    TRADING_DAYS[67:69],
                    self.choice(TRADING_DAYS) + timedelta(self.randrange(3)),
                )
            )
            delay = timedelta(
                hours=self.sometimes(0.3, [2, 3, -1, 400], 0),
                microseconds=self.randrange(2),
            )
            rows.append(
                dict(
                    symbol=self.sometimes(0.03, [None], self.symbol()),
                    published_at=self.sometimes(0.03, [None], published_at),
                    votes=self.choice([None, -1, 0, 5]),
                    headline=self.text(),
                    received_at=published_at + delay,
                )
            )
        rows = [
            row | {"outlet": OUTLETS[row["headline_id"] % 4]}
            for row in self.numbered("headline_id", rows)
        ]
        return rows + self.sample(rows, 100) + rows[:1] * 700

    def headline_logits(self):
        edge_cases = [
            None,
            [],
            [1.0, 2.0],
            [1.0] * 4,
            [1.0, None, 2.0],
            [math.nan, 0.0, 0.0],
            [0.0, 0.0, -math.inf],
        ]
        edge_cases += [
            [900.0, 899.0, 900.0],
            [-900.0, -901.0, -899.0],
            [900.0, -900.0, 0.0],
        ]
        rows = [
            dict(
                headline_id=self.randrange(1500),
                scorer=self.choice(["tone_a", "tone_b"]),
                logits=self.sometimes(
                    0.3, edge_cases, self.choices([0.0, 0.5, 2.0], k=3)
                ),
            )
            for _ in range(2000)
        ]
        return self.numbered("score_id", rows)

    def price_bars(self):
        rows = []
        for symbol, day in self.symbol_days():
            close_overrides = {
                "AAA": 50.1 if day.month == 10 else None,
                "aaa": float(day.toordinal() % 1000),
            }
            close = close_overrides.get(symbol) or self.randrange(9000, 11000) / 100
            rows.append(
                dict(
                    symbol=symbol,
                    trade_date=day,
                    received_at=self.arrival(day),
                    **self.ohlcv(close),
                )
            )
        return self.numbered("bar_id", rows)

    def price_downloads(self):
        rows = []
        for _ in range(60):
            field_names = [
                "Open",
                "High",
                "Low",
                "Close",
                "Volume",
                *self.sample(["Adj Close", "Close", "open", None], 2),
            ]
            field_names = self.sample(field_names, self.sometimes(0.2, [5], 7))
            headers = [dict(field_name=name, ticker="T") for name in field_names]
            start = self.randrange(10)
            bars = [
                dict(
                    trade_date=self.sometimes(
                        0.1, [None], self.choice(TRADING_DAYS[:20])
                    ),
                    cells=[
                        self.sometimes(0.2, EDGE_CASE_NUMBERS, self.uniform(-9, 99))
                        for _ in field_names[self.randrange(2) :]
                    ],
                )
                for _ in range(20)
            ]
            rows.append(
                dict(
                    symbol=self.symbol(),
                    start_date=TRADING_DAYS[start],
                    end_date=TRADING_DAYS[start + 8],
                    headings=self.sometimes(0.1, [None, [], [None]], headers),
                    bars=self.sometimes(
                        0.1,
                        [None, []],
                        [*bars, None, dict(trade_date=TRADING_DAYS[9], cells=None)],
                    ),
                    received_at=datetime.combine(
                        self.choice(TRADING_DAYS[8:11]), time(12), timezone.utc
                    ),
                )
            )
        return self.numbered("download_id", rows)

    def intraday_bars(self):
        days = [
            *TRADING_DAYS[:3],
            *TRADING_DAYS[30:33],
            *TRADING_DAYS[63:73:2],
            TRADING_DAYS[-1],
        ]
        rows = [
            dict(symbol=self.symbol(), bar_time=self.moment(self.choice(days)))
            | self.ohlcv(self.uniform(90, 110), 0.02)
            for _ in range(1500)
        ]
        return self.numbered("bar_id", rows)

    def feature_rows(self):
        rows = []
        for symbol, day in self.symbol_days():
            base_features = {
                name: self.sometimes(0.5, [self.random()], self.randrange(8) / 8)
                for name in FEATURES
            }
            base_features.update(
                day_return=self.gauss(0, 0.1),
                sma_20=0.1,
                atr_14=base_features["atr_14"] if day.month > 10 else None,
            )
            features = {
                name: self.sometimes(0.05, EDGE_CASE_NUMBERS[:4], value)
                for name, value in base_features.items()
            }
            rows.append(
                dict(
                    symbol=symbol,
                    trade_date=day,
                    label=self.label(),
                    **features,
                    **self.ohlcv(1e-7 / 3, 0.1),
                )
            )
        return self.numbered("row_id", rows)

    def prediction_rows(self):
        rows = [
            dict(
                model_name=model,
                symbol=symbol,
                trade_date=day,
                label={"only ups": 1, "unlabelled": None}.get(model, self.label()),
                day_return=(
                    0.013
                    if symbol == "aaa"
                    else self.sometimes(0.04, EDGE_CASE_NUMBERS, self.gauss(0, 0.02))
                ),
                pred_prob=self.sometimes(
                    0.3, [self.random()], self.randrange(101) / 100
                ),
                pred_label=0 if symbol == "AAA" else self.randrange(2),
                received_at=self.arrival(day),
            )
            for model in ("a", "B", "only ups", "unlabelled")
            for symbol, day in self.symbol_days()
        ]
        return self.numbered("row_id", rows)

    def token_weights(self):
        fixed_weights = {"gain": (2, -1, 0), "loss": (-1, 2, 0), "flat": (1, 1, 0)}
        weights = {
            word: fixed_weights.get(word)
            or [self.randint(-200, 200) / 256 for _ in TONES]
            for word in WORDS
        }
        return [
            dict(zip(TABLES["token_weights"], (word, *tone_weights)))
            for word, tone_weights in weights.items()
        ]

    def saved_trees(self):
        depths = {1: 0, **dict.fromkeys((2, 3, 5, 8, 9, 10), 4)}
        return [
            node
            for tree_no, depth in depths.items()
            for node in self.subtree(tree_no, 1, depth)
        ]

    def subtree(self, tree_no, node_no, depth):
        split = dict(
            split_value=self.randrange(8) / 8, missing_left=self.random() < 0.5
        )
        node = dict(tree_no=tree_no, node_no=node_no, **split)
        if depth == 0 or self.random() < 0.1:
            return [
                dict(
                    node,
                    feature="leaf",
                    leaf_value=self.randint(-2, 2) / 4,
                    cover=self.randint(1, 99),
                )
            ]
        left, right = (
            self.subtree(tree_no, 2 * node_no + side, depth - 1) for side in (0, 1)
        )
        cover = left[0]["cover"] + right[0]["cover"]
        return [
            dict(node, feature=self.choice(FEATURES), leaf_value=9.0, cover=cover),
            *left,
            *right,
        ]

    def documents(self):
        return self.numbered("doc_id", [dict(text=text) for text in EDGE_CASE_TEXTS])
