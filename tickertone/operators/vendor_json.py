"""Parsing of vendor JSON price responses, whose layout and types vary between responses.

Each response is parsed once into Spark's schemaless ``VARIANT`` type and normalized to ``headings`` and
``bars``, so downstream code can treat it like a flat download. Three layouts are detected from the payload::

    table      {"columns": [["Open", "ABC"], ...], "index": [<date>, ...], "data": [[1.5, ...], ...]}
    records    [{"Date": <date>, "Open": 1.5, ...}, ...]
    series     {"Date": [<date>, ...], "Open": [1.5, ...], ...}

The ticker in a header is optional. Numbers may be quoted, or wrapped as in ``{"raw": 1.5}`` or ``{"ABC": 1.5}``. Dates
are ISO strings, or Unix epoch seconds or milliseconds in UTC. Any other value is parsed as null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.dates import DAY, parse_strict_date
from tickertone.schemas import require_columns

PAYLOAD_PATHS = ("$.result[0]", "$.result", "$.bars", "$")
DATE_FIELDS = ("Date", "date", "timestamp")

# This is the year 5138 in epoch seconds and 1973 in epoch milliseconds.
_EPOCH_MILLIS_THRESHOLD = 1e11
_LIST = "array<variant>"
_OBJECT = "map<string, variant>"


def parse_responses(
    responses: DataFrame,
    payload_paths: Sequence[str] = PAYLOAD_PATHS,
    field_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each response's JSON ``body`` with parsed ``headings`` and ``bars`` columns, without a shuffle.

    Prices are read from the first JSON path in ``payload_paths`` that exists. ``field_mapping`` maps vendor field
    names to canonical ones, such as ``o`` to ``Open``. Invalid JSON or an unsupported layout yields no headers,
    so the response is rejected downstream like any other with missing fields.
    """
    require_columns(responses, ["body"], "vendor responses")
    passthrough_cols = [
        name for name in responses.columns if name not in ("body", "headings", "bars")
    ]

    def project_step(df: DataFrame, **expressions: Column) -> DataFrame:
        """Project through a single-element ``explode`` so Catalyst cannot inline the expressions at every reference."""
        return df.select(
            *passthrough_cols, F.explode(F.array(_struct(**expressions))).alias("_step")
        )

    def get_step_field(name: str) -> Column:
        return F.col("_step")[name]

    parsed_df = project_step(responses, document=F.try_parse_json("body"))
    payload = F.coalesce(
        *[
            F.try_variant_get(get_step_field("document"), path, "variant")
            for path in payload_paths
        ]
    )
    payload_df = project_step(
        parsed_df,
        records=_try_cast_variant(payload, f"array<{_OBJECT}>"),
        fields=_try_cast_variant(payload, _OBJECT),
    )
    table = (
        F.when(
            get_step_field("records").isNotNull(),
            _parse_records_payload(get_step_field("records")),
        )
        .when(
            F.map_contains_key(get_step_field("fields"), "columns"),
            _parse_table_payload(get_step_field("fields")),
        )
        .otherwise(_parse_series_payload(get_step_field("fields")))
    )
    rename_map = F.create_map(
        *[F.lit(name) for pair in (field_mapping or {"": ""}).items() for name in pair]
    )

    def rename_header(header: Column) -> Column:
        return header.withField(
            "field_name",
            F.coalesce(rename_map[header["field_name"]], header["field_name"]),
        )

    def build_bar(raw_date: Column, cells: Column) -> Column:
        return _struct(trade_date=_parse_date(raw_date), cells=cells)

    return project_step(payload_df, grid=table).select(
        *passthrough_cols,
        F.transform(get_step_field("grid")["headings"], rename_header).alias(
            "headings"
        ),
        F.zip_with(
            get_step_field("grid")["dates"], get_step_field("grid")["rows"], build_bar
        ).alias("bars"),
    )


def _parse_table_payload(fields: Column) -> Column:
    def parse_header(column: Column) -> Column:
        name = F.coalesce(
            F.try_variant_get(column, "$[0]", "string"),
            _try_cast_variant(column, "string"),
        )
        return _struct(
            field_name=name, ticker=F.try_variant_get(column, "$[1]", "string")
        )

    return _struct(
        headings=F.transform(_try_cast_variant(fields["columns"], _LIST), parse_header),
        dates=_try_cast_variant(fields["index"], _LIST),
        rows=F.transform(
            _try_cast_variant(fields["data"], _LIST),
            lambda row: F.transform(_try_cast_variant(row, _LIST), _parse_number),
        ),
    )


def _parse_records_payload(records: Column) -> Column:
    def build_table(field_names: Column) -> Column:
        return _struct(
            headings=_build_flat_headers(field_names),
            dates=F.transform(records, _get_date_field),
            rows=F.transform(
                records,
                lambda record: F.transform(
                    field_names, lambda name: _parse_number(record[name])
                ),
            ),
        )

    return _bind_once(
        F.array_distinct(F.flatten(F.transform(F.array_compact(records), F.map_keys))),
        build_table,
    )


def _parse_series_payload(fields: Column) -> Column:
    dates = _try_cast_variant(_get_date_field(fields), _LIST)

    def build_table(series: Column) -> Column:
        return _struct(
            headings=_build_flat_headers(F.map_keys(series)),
            dates=dates,
            rows=F.transform(
                dates,
                lambda _, index: F.transform(
                    F.map_values(series), lambda values: F.get(values, index)
                ),
            ),
        )

    numeric_series = F.transform_values(
        fields,
        lambda _, values: F.transform(_try_cast_variant(values, _LIST), _parse_number),
    )
    return _bind_once(
        F.map_filter(numeric_series, lambda _, values: values.isNotNull()), build_table
    )


def _parse_number(value: Column) -> Column:
    wrapper = _try_cast_variant(value, _OBJECT)
    unwrapped = F.when(F.size(wrapper) == 1, F.map_values(wrapper)[0]).otherwise(
        wrapper["raw"]
    )
    # Cast to string first so booleans are not coerced to 1 and 0.
    return _try_cast_variant(F.coalesce(unwrapped, value), "string").try_cast("double")


def _parse_date(value: Column) -> Column:
    text = _try_cast_variant(value, "string")
    epoch = text.try_cast("double")
    epoch_seconds = F.when(
        F.abs(epoch) >= _EPOCH_MILLIS_THRESHOLD, epoch / 1000
    ).otherwise(epoch)
    date_from_epoch = F.date_from_unix_date(
        F.floor(epoch_seconds / DAY.total_seconds()).try_cast("int")
    )
    return F.coalesce(
        parse_strict_date(F.substring(text, 1, 10)),
        F.when(~F.isnan(epoch), date_from_epoch),
    )


def _get_date_field(fields: Column) -> Column:
    return F.coalesce(*[fields[name] for name in DATE_FIELDS])


def _build_flat_headers(field_names: Column) -> Column:
    return F.transform(
        field_names,
        lambda name: _struct(field_name=name, ticker=F.lit(None).cast("string")),
    )


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reference it for every element."""
    return F.transform(F.array(value), func)[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
