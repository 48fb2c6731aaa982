"""The command line for the file-to-file jobs. Paths ending in .parquet are read as Parquet, others as CSV."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import (
    backtesting,
    features,
    publishing,
    scoring,
    training,
    update_run,
)
from tickertone.jobs.inputs import read_lexicon
from tickertone.jobs.news_archive import REJECTS, score_news_file, score_valid_records
from tickertone.jobs.price_archive import PriceArchive
from tickertone.jobs.release_audit import AuditThresholds, publish_file_audited
from tickertone.jobs.sentiment_in_sql import query_files
from tickertone.models.lexicon import LexiconScorer
from tickertone.models.transformer import BATCH_SIZE, BatchScorer, create_onnx_scorer
from tickertone.operators.combined_folds import TEST_BLOCKS_PER_FOLD
from tickertone.operators.purged_folds import EMBARGO_DATES
from tickertone.schemas import PRICE_BARS, TONES
from tickertone.session import session_builder
from tickertone.sources.csv_files import write_csv
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import read_files, create_local_dataframe

_MAX_DISPLAY_ROWS = 20

Job = Callable[[SparkSession, Namespace], DataFrame]
"""A subcommand handler that runs a job and returns a DataFrame to display. Its docstring is used as the help text."""


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"tickertone {args.command}").getOrCreate()
    )
    args.job(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the feature table, then validate and train on it"""
    job_args = args.news, args.prices, _scorer(spark, args), args.features, args.model
    return features.build_and_train(
        spark, *job_args, args.symbol, args.in_order
    ).orderBy("fold")


def _features(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the feature table from raw news and prices"""
    build_fn = (
        features.build_features_as_known
        if args.point_in_time
        else features.build_features
    )
    return build_fn(
        spark,
        args.news,
        args.prices,
        _scorer(spark, args),
        args.features,
        args.symbol,
        args.in_order,
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate walk-forward, refit and save"""
    if args.early_stopping:
        return training.train_from_file_with_early_stopping(
            spark, args.features, args.model
        ).orderBy("tree_count", ascending=False)
    return training.train_from_file(spark, args.features, args.model).orderBy(
        "fold", "class_name"
    )


def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate with folds that train on both sides, apart from a purge and an embargo"""
    cv_options = {
        "horizon": args.horizon,
        "embargo": args.embargo,
        "weigh_overlap": args.weigh_overlap,
    }
    tables = training.cross_validate_file(
        spark, args.features, args.output, **cv_options
    )
    return tables["report"].orderBy("fold", "class_name")


def _backtest_paths(spark: SparkSession, args: Namespace) -> DataFrame:
    """backtest along many out-of-sample histories, from purged folds that test several blocks together"""
    tables = training.backtest_paths(
        spark, args.features, args.output, args.horizon, args.embargo, args.together
    )
    return tables["report"].orderBy("path_no", "class_name")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """predict every row"""
    return scoring.score_file(
        spark, args.model, args.features, args.output, args.in_order, args.decimals
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """classification report and confusion matrix"""
    return scoring.evaluate_file(spark, args.model, args.features)


def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """final capital of long-or-flat and of buy-and-hold"""
    if args.curves:
        write_csv(
            backtesting.backtest_file(spark, args.predictions, args.keys), args.curves
        )
    return backtesting.backtest_file_totals(spark, args.predictions, args.keys)


def _score_news(spark: SparkSession, args: Namespace) -> DataFrame:
    """score every headline of one large news file, numbered by its record"""
    if args.tolerate is not None:
        tables = score_valid_records(
            spark, args.news, _scorer(spark, args), args.output, args.tolerate
        )
        return tables[REJECTS].drop("record").orderBy("record_no")
    return score_news_file(spark, args.news, _scorer(spark, args), args.output)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run Spark SQL in which sentiment(text) gives pos, neg and neu"""
    result_df = query_files(spark, args.query, dict(args.table), _scorer(spark, args))
    return write_csv(result_df, args.output) if args.output else result_df


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """write features as CSV files that are ordered across files"""
    return (
        features.export_sorted_features(spark, args.features, args.output)
        .groupBy("file_no")
        .count()
        .orderBy("file_no")
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """take in delivered news files and vendor responses, publish new predictions and count the changed signals"""
    paths = update_run.UpdatePaths(
        args.news, args.prices, args.news_files, args.downloads, args.model
    )
    release = update_run.apply_deliveries(
        spark, paths, _scorer(spark, args), args.output
    )
    return release[update_run.SIGNAL_CHANGES].groupBy("signal_change").count()


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """add daily bars to a monthly archive, which other jobs take as their prices"""
    if args.changes:
        require_no_path_overlap(spark, args.changes, args.prices, args.archive)
    archive = PriceArchive(spark, args.archive)
    version = archive.add(read_files(spark, args.prices, PRICE_BARS, list(PRICE_BARS)))
    if args.changes:
        write_csv(archive.changes_since(version - 1), args.changes)
    month_range_exprs = "min(trade_month) AS earliest", "max(trade_month) AS latest"
    return archive.read().selectExpr(
        f"{version} AS version", "count(*) AS bars", *month_range_exprs
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish predictions and their backtest as the next release"""
    thresholds = {
        name: threshold
        for name in asdict(AuditThresholds())
        if (threshold := getattr(args, f"most_{name}")) is not None
    }
    if args.audit or thresholds:
        release_no = publish_file_audited(
            spark, args.predictions, args.store, AuditThresholds(**thresholds)
        )
    else:
        release_no = publishing.publish_file(spark, args.predictions, args.store)
    return (
        ReleaseStore(spark, args.store)
        .read(release_no)[publishing.BACKTEST]
        .selectExpr(f"{release_no} AS release_no", "*")
    )


def _releases(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the releases of a store, after creating it or rolling it back if asked to"""
    store = ReleaseStore(spark, args.store)
    if args.create:
        store.create()
    if args.roll_back is not None:
        store.roll_back(args.roll_back)
    release_numbers = store.numbers()[::-1]
    current_release_no = store.read().number if release_numbers else None
    rows = [
        (
            release_no,
            ", ".join(store.read(release_no)),
            release_no == current_release_no,
        )
        for release_no in release_numbers
    ]
    return create_local_dataframe(
        spark, rows, {"release_no": "int", "tables": "string", "is_current": "boolean"}
    )


def _scorer(spark: SparkSession, args: Namespace) -> BatchScorer | LexiconScorer:
    if args.onnx_model:
        runtime_options = {"device": args.device, "installed": args.model_installed}
        return create_onnx_scorer(
            spark, args.onnx_model, args.label_order, args.batch_size, **runtime_options
        )
    if args.model_loader:
        return BatchScorer(
            pkgutil.resolve_name(args.model_loader),
            args.batch_size,
            args.label_order or TONES,
        )
    return read_lexicon(spark, args.token_weights)


def _add_scorer_options(parser: ArgumentParser) -> None:
    scorer_group = parser.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument(
        "--token-weights",
        metavar="PATH",
        help="table of token weights that scores the texts",
    )
    scorer_group.add_argument(
        "--onnx-model",
        metavar="PATH",
        help="folder with model.onnx and tokenizer.json instead",
    )
    scorer_group.add_argument(
        "--model-loader",
        metavar="MODULE:FUNCTION",
        help="function that gives any batch model",
    )
    parser.add_argument(
        "--label-order",
        nargs=3,
        choices=TONES,
        help="the model's outputs (default: as it declares)",
    )
    parser.add_argument(
        "--model-installed",
        action="store_true",
        help="every executor has the ONNX folder itself",
    )
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="texts per call of the model"
    )
    parser.add_argument(
        "--device",
        help="cpu, cuda or cuda:N for the ONNX model (default: a GPU if there is one)",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, **path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=True,
                metavar="PATH",
                help=help_text,
            )
        return subparser

    raw_input_options = {"news": "wide daily news", "prices": "daily bars"}
    run_parser = add_command(
        "run",
        _run,
        **raw_input_options,
        features="feature folder to write",
        model="model folder to write",
    )
    features_parser = add_command(
        "features", _features, **raw_input_options, features="feature folder to write"
    )
    features_parser.add_argument(
        "--point-in-time",
        action="store_true",
        help="use only what had been received by each day",
    )
    for subparser in (run_parser, features_parser):
        subparser.add_argument(
            "--symbol",
            help="the instrument to select, or to name files without a symbol column",
        )

    train_parser = add_command(
        "train", _train, features="labelled features", model="model folder to write"
    )
    train_parser.add_argument(
        "--early-stopping",
        action="store_true",
        help="grow trees only while they help on later dates",
    )
    experiment_options = {
        "features": "labelled features",
        "output": "release store to publish to",
    }
    backtest_paths_parser = add_command(
        "backtest-paths", _backtest_paths, **experiment_options
    )
    backtest_paths_parser.add_argument(
        "--together",
        type=int,
        default=TEST_BLOCKS_PER_FOLD,
        help="blocks that one model tests",
    )
    cv_parser = add_command("cross-validate", _cross_validate, **experiment_options)
    cv_parser.add_argument(
        "--weigh-overlap",
        action="store_true",
        help="let labels share the moves that they all span",
    )
    for subparser in (cv_parser, backtest_paths_parser):
        subparser.add_argument(
            "--horizon", type=int, default=1, help="dates that a label looks ahead"
        )
        subparser.add_argument(
            "--embargo",
            type=int,
            default=EMBARGO_DATES,
            help="dates left out after each test block",
        )

    score_parser = add_command(
        "score",
        _score,
        model="saved model",
        features="features",
        output="prediction folder to write",
    )
    score_parser.add_argument(
        "--decimals",
        type=int,
        help="round the features to this many decimals for the model",
    )
    add_command(
        "evaluate", _evaluate, model="saved model", features="labelled features"
    )
    backtest_parser = add_command("backtest", _backtest, predictions="predictions")
    backtest_parser.add_argument(
        "--keys",
        nargs="*",
        help="columns that name a series (default: symbol, if there is one)",
    )
    backtest_parser.add_argument(
        "--curves", metavar="PATH", help="also write the daily equity curves here"
    )

    score_news_parser = add_command(
        "score-news",
        _score_news,
        news="wide daily news as CSV",
        output="Parquet folder to write",
    )
    tolerate_help = "set faulty records aside, up to this share of all, and publish them with the scores as a release"
    score_news_parser.add_argument(
        "--tolerate", type=float, metavar="SHARE", help=tolerate_help
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="a table to read",
    )
    sql_parser.add_argument(
        "--output", metavar="PATH", help="also write the result here"
    )
    add_command("export", _export, features="features", output="folder to write")

    delivery_options = {
        "news_files": "table of delivered CSV files",
        "downloads": "table of vendor responses",
    }
    update_parser = add_command(
        "update",
        _update,
        **raw_input_options,
        **delivery_options,
        model="saved model",
        output="release store to publish to",
    )
    archive_parser = add_command(
        "archive", _archive, prices="delivered daily bars", archive="archive folder"
    )
    archive_parser.add_argument(
        "--changes",
        metavar="PATH",
        help="also write the bars that this added or revised here",
    )
    publish_parser = add_command(
        "publish", _publish, predictions="predictions", store="release store"
    )
    publish_parser.add_argument(
        "--audit", action="store_true", help="refuse predictions that restate too much"
    )
    for name, threshold in asdict(AuditThresholds()).items():
        publish_parser.add_argument(
            f"--most-{name}",
            type=float,
            metavar="SHARE",
            help=f"audit with this limit, not {threshold}",
        )
    releases_parser = add_command("releases", _releases, store="release store")
    releases_parser.add_argument(
        "--create",
        action="store_true",
        help="let jobs publish their output at this path",
    )
    releases_parser.add_argument(
        "--roll-back",
        type=int,
        metavar="NUMBER",
        help="make this release current again",
    )

    for subparser in (run_parser, features_parser, score_parser):
        subparser.add_argument(
            "--in-order",
            action="store_true",
            help="order the rows across the written files too",
        )
    for subparser in (
        run_parser,
        features_parser,
        score_news_parser,
        sql_parser,
        update_parser,
    ):
        _add_scorer_options(subparser)
    return parser
