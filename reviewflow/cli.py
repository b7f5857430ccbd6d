"""Rate product reviews from their text on Spark, asking a language model only when in doubt."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from reviewflow.catalog import discover_jobs
from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD
from reviewflow.functions.names import plain_name
from reviewflow.models.checkpoints import OnnxExport, TransformersCheckpoint
from reviewflow.models.holdout import SamplingConfig
from reviewflow.models.pretrained import TextClassifier, TokenGenerator
from reviewflow.models.rating import ModelSettings
from reviewflow.operators.cascade import Scorer
from reviewflow.operators.labels import STAR_LABELS, LabelScheme
from reviewflow.operators.scorers import (
    ModelLoader,
    prompt_model_scorer,
    sentiment_model_scorer,
    word_list_scorer,
)
from reviewflow.plans.application import rate_csv_files
from reviewflow.reporting import enable_reports
from reviewflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    enable_reports()
    options.carry_out(options)


def _handle_rate(options: Namespace) -> None:
    spark = build_session(options.master)
    settings = ModelSettings(
        stop_words=tuple(StopWordsRemover.loadDefaultStopWords(options.language)),
        text_columns=(*options.short_text_columns, *options.text_columns),
        long_columns=tuple(options.text_columns),
        min_tokens=options.min_tokens,
        n_buckets=options.buckets,
        l2_penalty=options.l2_penalty,
    )
    sampling = SamplingConfig(
        options.train_share,
        options.seed,
        options.imbalance_threshold,
        options.weigh_classes,
    )
    rate_csv_files(
        spark,
        options.csv_path,
        options.output_dir,
        settings,
        _build_scorer(spark, options),
        options.label_column,
        sampling,
        options.threshold,
        LabelScheme(
            dict(options.classes) or STAR_LABELS.classes,
            dict(options.star_classes) or None,
        ),
    )


def _handle_run(options: Namespace) -> None:
    job = discover_jobs()[options.job]
    settings = dict(options.settings)
    job_params = list(_get_job_parameters(options.job))
    model_name = options.sentiment_model or options.prompt_model
    if unknown := settings.keys() - job_params:
        raise SystemExit(
            f"{options.job} has no setting {min(unknown)}; it takes {job_params}"
        )
    if "load_model" in job_params and not model_name:
        raise SystemExit(f"{options.job} needs --sentiment-model or --prompt-model")

    spark = build_session(options.master)
    if "load_model" in job_params:
        settings["load_model"] = _build_model_loader(spark, options)
    elif model_name or options.word_list:
        if "scorer" not in job_params:
            raise SystemExit(f"{options.job} has no second stage")
        settings["scorer"] = _build_scorer(spark, options)
    result = job(spark, options.folder, **settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _handle_describe(options: Namespace) -> None:
    if options.job is None:
        for name, job in discover_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    print(inspect.getdoc(discover_jobs()[options.job]), end="\n\n")
    for name, param in _get_job_parameters(options.job).items():
        print(
            name
            if param.default is param.empty
            else f"{name}={json.dumps(param.default)}"
        )


def _get_job_parameters(job_name: str) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return dict(
        list(inspect.signature(discover_jobs()[job_name]).parameters.items())[2:]
    )


def _build_scorer(spark: SparkSession, options: Namespace) -> Scorer:
    if options.word_list:
        return word_list_scorer(spark.read.parquet(options.word_list))
    scorer_factory = (
        sentiment_model_scorer if options.sentiment_model else prompt_model_scorer
    )
    return scorer_factory(_build_model_loader(spark, options))


def _build_model_loader(spark: SparkSession, options: Namespace) -> ModelLoader:
    name = options.sentiment_model or options.prompt_model
    checkpoint = (
        OnnxExport.in_folder(spark, name)
        if options.onnx
        else TransformersCheckpoint(name)
    )
    return (
        TextClassifier(checkpoint)
        if options.sentiment_model
        else TokenGenerator(checkpoint)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reviewflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_rate_arguments(
        commands.add_parser("rate", help="train on CSV files, relabel and report")
    )
    _add_run_arguments(commands.add_parser("run", help="run one job on a data folder"))
    jobs_parser = commands.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?", choices=discover_jobs(), metavar="job")
    jobs_parser.set_defaults(carry_out=_handle_describe)
    return parser


def _add_rate_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(carry_out=_handle_rate)
    parser.add_argument(
        "csv_path", help="a CSV file with a header, or a folder of them"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the predictions and the model"
    )
    _add_second_stage_arguments(parser, required=True)

    def add_option(
        flag: str, default: object, help_text: str, **kwargs: object
    ) -> None:
        kwargs.setdefault("type", type(default))
        parser.add_argument(
            flag, default=default, help=f"{help_text} ({default})", **kwargs
        )

    column_kwargs = {"type": plain_name, "metavar": "NAME"}
    add_option("--label-column", "score", "the column with the stars", **column_kwargs)
    add_option(
        "--text-columns",
        ["text"],
        "the columns to learn from",
        nargs="+",
        **column_kwargs,
    )
    add_option(
        "--short-text-columns",
        [],
        "further ones that may be short",
        nargs="+",
        **column_kwargs,
    )
    pair_kwargs = {"type": _parse_class_pair, "nargs": "+", "metavar": "NUMBER=CLASS"}
    add_option(
        "--classes",
        [],
        "classes for the labels, if not the stars 1 to 5",
        **pair_kwargs,
    )
    add_option(
        "--star-classes", [], "classes for the stars of the second stage", **pair_kwargs
    )
    add_option(
        "--min-tokens", ModelSettings.min_tokens, "the shortest text that is used"
    )
    add_option("--language", "english", "which of Spark's stop lists applies")
    add_option("--buckets", ModelSettings.n_buckets, "hash buckets per text column")
    add_option(
        "--l2-penalty", ModelSettings.l2_penalty, "strength of the regularisation"
    )
    add_option(
        "--train-share",
        SamplingConfig.train_share,
        "share of the reviews to learn from",
    )
    add_option("--seed", SamplingConfig.seed, "seed of the split and of under-sampling")
    add_option(
        "--imbalance-threshold",
        SamplingConfig.imbalance_threshold,
        "ratio to balance",
        type=float,
    )
    add_option(
        "--threshold", CONFIDENCE_THRESHOLD, "confidence that needs no second opinion"
    )
    parser.add_argument(
        "--weigh-classes",
        action="store_true",
        help="weigh the loss instead of under-sampling",
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(carry_out=_handle_run)
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    parser.add_argument("folder", help="the folder with the job's input")
    parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="parameters of the job",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result instead of showing it"
    )
    _add_second_stage_arguments(parser, required=False)


def _add_second_stage_arguments(parser: ArgumentParser, required: bool) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--sentiment-model", metavar="MODEL", help="ask a five-star classifier"
    )
    group.add_argument(
        "--prompt-model", metavar="MODEL", help="prompt an encoder-decoder"
    )
    group.add_argument(
        "--word-list", metavar="PATH", help="use a Parquet table of word, stars"
    )
    parser.add_argument(
        "--onnx",
        action="store_true",
        help="MODEL is an ONNX export, not one for transformers",
    )


def _parse_class_pair(argument: str) -> tuple[int, int]:
    label, class_index = argument.split("=")
    return int(label), int(class_index)


def _parse_setting(argument: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {argument!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
