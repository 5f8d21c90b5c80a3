"""Command-line interface: ``python -m wardcast COMMAND --source FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, MORTALITY_LABEL
from wardcast.errors import WardcastError
from wardcast.models.boosting import Boosted
from wardcast.models.search import GRIDS, SearchSpace
from wardcast.operators.calibration import CALIBRATION_METHODS
from wardcast.plans import deployment, export, refresh
from wardcast.plans.dashboard import build_overview
from wardcast.plans.leakage import MODES, run_audit
from wardcast.plans.run import STAGES, Run
from wardcast.plans.study import Study
from wardcast.queries import (
    audits,
    explanations,
    features,
    labels,
    scores,
    streams,
    training,
)
from wardcast.session import build_session
from wardcast.settings import Design, OutcomePatterns, RiskBands, Windows
from wardcast.sources.delimited import land_downloads
from wardcast.sources.stages import StageStore
from wardcast.sources.tables import SourceTables
from wardcast.streaming.labels import start_horizon_labels
from wardcast.streaming.live import Pace
from wardcast.streaming.readings import start_signal_stats, start_triage
from wardcast.streaming.risk import start_alert_counts, start_risk_scores

log = logging.getLogger("wardcast")

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (features, labels, audits, training, scores, explanations, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "triage": lambda study, folder, trigger, _: start_triage(study, folder, trigger),
    "signal_stats": lambda study, folder, trigger, _: start_signal_stats(
        study, folder, trigger
    ),
    "labels": lambda study, folder, trigger, _: start_horizon_labels(
        study, folder, trigger
    ),
    "risk_scores": start_risk_scores,
    "alert_counts": lambda study, *args: start_alert_counts(study.sources, *args),
}


def _run(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    grids = {
        params_cls: grid
        for params_cls, grid in options.grids.items()
        if params_cls.family in options.families
    }
    if not grids:
        raise WardcastError("none of the chosen families has a grid")
    search_space = SearchSpace(grids, options.candidates, options.folds, options.seed)
    design = Design(
        options.test_share,
        options.calibration_folds,
        options.explanation_sample,
        options.seed,
    )
    horizon_params = Boosted(n_trees=options.horizon_trees, seed=options.seed)
    model_args = (
        options.target,
        search_space,
        options.calibration,
        horizon_params,
        design,
    )
    run = Run(study, store, *model_args, max_fits=options.max_fits)
    if options.display_secret_file:
        run = replace(
            run, display_secret=options.display_secret_file.read_text().strip()
        )
    run.execute(options.stages)


def _monitor(_: Study, store: StageStore, options: argparse.Namespace) -> None:
    published = export.Export.open(store.below(export.FOLDER))
    overview_df = build_overview(
        published, RiskBands(options.moderate, options.high), options.select
    )
    overview_df.where(f"risk_rank <= {options.rows} OR is_selected").orderBy(
        "risk_rank"
    ).show(options.rows + 1)


def _package(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    deployment.build_model_package(
        study, options.before, Boosted(n_trees=options.trees)
    ).save(store)


def _score(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    deployment.score_new_stays(
        study, store, options.since, RiskBands(options.moderate, options.high)
    )


def _resume(study: Study, store: StageStore, _: argparse.Namespace) -> None:
    Run(study, store).resume_data_stages().show()


def _refresh(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    stays_df = replace(
        study.sources, location=options.stays or study.sources.location
    ).read("icustays")
    (refresh.load_cohort if options.first else refresh.refresh_cohort)(
        store, stays_df, study
    )


def _audit(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    run_audit(store, options.mode, study.windows).require_pass()


def _load_csv(study: Study, store: StageStore, _: argparse.Namespace) -> None:
    land_downloads(store.spark, study.sources.location, store.folder)


def _stream(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    trigger = Pace(options.files_per_batch, options.interval)
    bands = RiskBands(options.moderate, options.high)
    STREAMS[options.job](study, store.path(options.job), trigger, bands).drained()


def _query(study: Study, store: StageStore, options: argparse.Namespace) -> None:
    store.write(
        options.name, QUERIES[options.name](store.spark, study.sources.location)
    )


def _grids(text: str) -> dict:
    families = {params_cls.family: params_cls for params_cls in GRIDS}
    grids = json.loads(text)
    if not grids or not grids.keys() <= families.keys():
        raise argparse.ArgumentTypeError(
            f"name at least one family, of {', '.join(families)}"
        )
    return {families[family]: grid for family, grid in grids.items()}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="wardcast", description="Early-warning risk analytics for intensive care."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, with_windows: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(
            handler=handler,
            format="parquet",
            **vars(Windows()),
            **vars(OutcomePatterns()),
        )
        needs_source = name not in ("audit", "monitor")
        subparser.add_argument(
            "--source",
            required=needs_source,
            help="folder, or catalog database, of the inputs",
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the stage tables and results"
        )
        if with_windows:
            subparser.add_argument("--format", choices=("parquet", "orc", "catalog"))
            subparser.add_argument("--observation-hours", type=int)
            subparser.add_argument(
                "--horizons",
                type=int,
                nargs="+",
                help="in hours; the first is the published one",
            )
            subparser.add_argument("--min-stay-hours", type=int)
            for outcome in vars(OutcomePatterns()):
                subparser.add_argument(
                    f"--{outcome}",
                    metavar="REGEX",
                    help="what such a code's label must contain",
                )
        return subparser

    run = add_command(
        "run", _run, "run all stages, or the named ones from stored results"
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--target", choices=(COMPOSITE_LABEL, MORTALITY_LABEL), default=COMPOSITE_LABEL
    )
    run.add_argument("--calibration", choices=CALIBRATION_METHODS, default="isotonic")
    families = [params_cls.family for params_cls in GRIDS]
    run.add_argument("--families", nargs="+", choices=families, default=families)
    run.add_argument(
        "--grids",
        type=_grids,
        default=GRIDS,
        help='JSON, such as {"forest": {"n_trees": [100, 200]}}',
    )
    run.add_argument(
        "--candidates",
        type=int,
        default=SearchSpace.n_candidates,
        help="grid points tried per family",
    )
    run.add_argument("--folds", type=int, default=SearchSpace.folds)
    run.add_argument(
        "--max-fits",
        type=int,
        help="stop the search after this many new fits; a later run resumes it",
    )
    run.add_argument("--horizon-trees", type=int, default=Boosted.n_trees)
    run.add_argument(
        "--test-share",
        type=Fraction,
        default=Design.test_share,
        help="such as 0.25 or 1/3",
    )
    run.add_argument("--calibration-folds", type=int, default=Design.calibration_folds)
    run.add_argument(
        "--explanation-sample",
        type=int,
        default=Design.explanation_sample,
        help="test stays to explain",
    )
    run.add_argument("--seed", type=int, default=Design.seed)
    run.add_argument(
        "--display-secret-file",
        type=Path,
        help="keeps display ids the same from run to run",
    )

    monitor = add_command(
        "monitor",
        _monitor,
        "show the head of a run's exported risk list",
        with_windows=False,
    )
    monitor.add_argument("--select", metavar="DISPLAY_ID")
    monitor.add_argument("--rows", type=int, default=20)
    package = add_command(
        "package", _package, "fit and save a calibrated model for new stays"
    )
    package.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="use outcomes known by then",
    )
    package.add_argument("--trees", type=int, default=Boosted.n_trees)
    score = add_command(
        "score", _score, "score newly admitted stays with the saved package"
    )
    score.add_argument("--since", type=datetime.fromisoformat, required=True)

    add_command("resume", _resume, "finish the data stages after a stop")
    load = add_command(
        "refresh",
        _refresh,
        "take a load of stays into the stored cohort, features and labels",
    )
    load.add_argument(
        "--stays",
        help="where the load's icustays table lies, if not among the other sources",
    )
    load.add_argument(
        "--first", action="store_true", help="begin the stored tables with this load"
    )
    audit = add_command("audit", _audit, "check stored stage tables for leakage")
    audit.add_argument("--mode", choices=MODES, default="all")
    add_command(
        "load-csv",
        _load_csv,
        "land CSV downloads as typed source tables",
        with_windows=False,
    )
    query = add_command(
        "query", _query, "store the result of a ready-made query", with_windows=False
    )
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")

    stream = add_command("stream", _stream, "keep a table current while rows arrive")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    for command_parser in (monitor, score, stream):
        command_parser.add_argument(
            "--moderate", type=float, default=RiskBands.moderate
        )
        command_parser.add_argument("--high", type=float, default=RiskBands.high)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 on a ``WardcastError`` such as invalid input or a failed audit."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    windows = Windows(
        options.observation_hours, tuple(options.horizons), options.min_stay_hours
    )
    patterns = OutcomePatterns(options.vasopressor, options.ventilation)
    study = Study(
        SourceTables(spark, options.source, options.format), windows, patterns
    )
    try:
        options.handler(study, StageStore(spark, options.output), options)
    except WardcastError as error:
        log.error("%s", error)
        return 1
    return 0
