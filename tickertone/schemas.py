"""Table schemas, shared column groups and required-column validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

SLOTS = tuple(f"top{slot}" for slot in range(1, 26))
PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")
INDICATORS = ("day_return", "ema_10", "sma_20", "rsi_14", "atr_14", "volume_lag1")

# Sentiment models emit positive, negative, neutral, while daily tables list positive, neutral, negative.
TONES = ("pos", "neg", "neu")
LOGITS = ("pos_logit", "neg_logit", "neu_logit")
SENTIMENT_FEATURES = ("pos_avg", "neu_avg", "neg_avg")
TECHNICAL_FEATURES = (
    "day_return",
    "rsi_14",
    "ema_10",
    "sma_20",
    "atr_14",
    "volume_lag1",
)
FEATURES = (*SENTIMENT_FEATURES, *TECHNICAL_FEATURES)


def double_fields(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


SYMBOL_DAY = {"symbol": "string", "trade_date": "date"}
BAR_VALUES = {**double_fields(PRICES), "volume": "bigint"}
PREDICTION = {"pred_prob": "double", "pred_label": "int"}

NEWS_DAYS = {
    "row_id": "bigint",
    "symbol": "string",
    "news_date": "date",
    "label": "int",
    **dict.fromkeys(SLOTS, "string"),
    "received_at": "timestamp",
}
NEWS_FILES = {
    "file_id": "bigint",
    "symbol": "string",
    "csv_text": "string",
    "received_at": "timestamp",
}
HEADLINE_FEED = {
    "headline_id": "bigint",
    "symbol": "string",
    "published_at": "timestamp",
    "votes": "int",
    "headline": "string",
    "received_at": "timestamp",
}
HEADLINE_LOGITS = {
    "score_id": "bigint",
    "headline_id": "bigint",
    "scorer": "string",
    "logits": "array<double>",
}
PRICE_BARS = {
    "bar_id": "bigint",
    **SYMBOL_DAY,
    **BAR_VALUES,
    "received_at": "timestamp",
}
PRICE_DOWNLOADS = {
    "download_id": "bigint",
    "symbol": "string",
    "start_date": "date",
    "end_date": "date",
    "headings": "array<struct<field_name:string,ticker:string>>",
    "bars": "array<struct<trade_date:date,cells:array<double>>>",
    "received_at": "timestamp",
}
INTRADAY_BARS = {
    "bar_id": "bigint",
    "symbol": "string",
    "bar_time": "timestamp",
    **BAR_VALUES,
}
FEATURE_TABLE = {
    **SYMBOL_DAY,
    "label": "int",
    **double_fields(SENTIMENT_FEATURES),
    **BAR_VALUES,
    **double_fields(INDICATORS),
}
FEATURE_ROWS = {"row_id": "bigint", **FEATURE_TABLE}
SCORED_ROWS = {**FEATURE_ROWS, **PREDICTION}
PREDICTION_ROWS = {
    "row_id": "bigint",
    "model_name": "string",
    **SYMBOL_DAY,
    "label": "int",
    "day_return": "double",
    **PREDICTION,
    "received_at": "timestamp",
}
TOKEN_WEIGHTS = {
    "token": "string",
    "pos_weight": "double",
    "neg_weight": "double",
    "neu_weight": "double",
}
TREE_NODES = {
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "split_value": "double",
    "missing_left": "boolean",
    "leaf_value": "double",
    "cover": "bigint",
}
DOCUMENTS = {"doc_id": "bigint", "text": "string"}

TABLES: Mapping[str, Schema] = {
    "news_days": NEWS_DAYS,
    "news_files": NEWS_FILES,
    "headline_feed": HEADLINE_FEED,
    "headline_logits": HEADLINE_LOGITS,
    "price_bars": PRICE_BARS,
    "price_downloads": PRICE_DOWNLOADS,
    "intraday_bars": INTRADAY_BARS,
    "feature_rows": FEATURE_ROWS,
    "prediction_rows": PREDICTION_ROWS,
    "token_weights": TOKEN_WEIGHTS,
    "saved_trees": TREE_NODES,
    "documents": DOCUMENTS,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    df_or_columns: DataFrame | Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if any. Does not trigger a Spark job."""
    columns = set(
        df_or_columns.columns if isinstance(df_or_columns, DataFrame) else df_or_columns
    )
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(source, missing)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Wide projections use SQL because it needs far fewer JVM calls."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        ]
    )
