"""Keep the joins of a workflow document up to date."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from joinwave.config import JobConfig
from joinwave.errors import JoinwaveError
from joinwave.jobs.batches import catch_up
from joinwave.jobs.publish import GROWTH_TABLE, run_workflow
from joinwave.jobs.schedule import get_watermark
from joinwave.jobs.views import rebuild_views, refresh_views
from joinwave.operators.diff import find_mismatches
from joinwave.operators.joins import evaluate
from joinwave.plans.loader import is_intermediate, load_workflow_file
from joinwave.plans.model import Link, View, Workflow
from joinwave.session import build_session
from joinwave.sources.scratch import scratch_scope
from joinwave.streaming.propagation import build_view_refresh_writer
from joinwave.streaming.sinks import run_available_now

logger = logging.getLogger("joinwave")

SUCCESS, VIEWS_DIFFER, FAILURE = 0, 1, 2

DEFAULT_OVERLAP = timedelta(days=21)


class Commands:
    """The subcommands for one configuration. Each returns the process's exit status."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self._spark = spark
        self._config = config
        self._catalog = config.catalog(spark)
        self._workflow = load_workflow_file(config.workflow, self._catalog)
        self._views = config.store(spark, "views")

    def check(self) -> int:
        """Check the workflow document, its modules and their change logs."""
        self._catalog.logs(self._workflow.module_names)
        for link in self._workflow.links:
            logger.info(
                "%s = %s %s join %s on %s",
                link.name,
                link.left.name,
                link.how,
                link.right.name,
                link.on,
            )
        return SUCCESS

    def run(
        self, until: datetime | None, max_rounds: int | None, ignore_stored: bool
    ) -> int:
        """Publish the affected keys and joined rows in <output>/affected."""
        published = run_workflow(
            self._config.workflow,
            self._catalog,
            self._config.since,
            self._config.store(self._spark, "affected"),
            until=until,
            use_stored_results=not ignore_stored,
            max_rounds=max_rounds,
        )
        for round_no, module, old_count, new_count, _ in sorted(
            published.read(GROWTH_TABLE).collect()
        ):
            logger.info(
                "round %d, %s: %d keys before, %d after",
                round_no,
                module,
                old_count,
                new_count,
            )
        return SUCCESS

    def catch_up(self, before: date | None, overlap: timedelta) -> int:
        """Save the affected keys of each day with new log rows in <output>/batches."""
        logs = self._catalog.logs(self._workflow.module_names)
        catch_up(
            self._config.store(self._spark, "batches"),
            self._workflow,
            logs,
            self._config.since,
            before,
            overlap,
        )
        return SUCCESS

    def rebuild(self) -> int:
        """Build every target from whole modules in <output>/views."""
        rebuild_views(
            self._views,
            {
                link: self._config.columns.get(link.name)
                for link in _target_links(self._workflow)
            },
        )
        return SUCCESS

    def refresh(
        self, until: datetime | None, overlap: timedelta, rebuild_above: float | None
    ) -> int:
        """Replace the impacted rows of the views in <output>/views."""
        saved = get_watermark(self._views, self._config.since)
        now = datetime.now()
        seeds = self._catalog.seeds(
            self._workflow.module_names, max(self._config.since, saved - overlap), until
        )
        cutoff = max(saved, until or now).isoformat()
        for report in refresh_views(
            self._views, self._stored_views(), seeds, rebuild_above, cutoff=cutoff
        ):
            logger.info("%s", report)
        return SUCCESS

    def stream(self, every: str | None) -> int:
        """Refresh the views in <output>/views after each batch of new log files."""

        def open_links() -> list[Link]:
            return _target_links(
                load_workflow_file(
                    self._config.workflow, self._config.catalog(self._spark)
                )
            )

        logs = self._catalog.log_streams(self._workflow.module_names)
        writer = build_view_refresh_writer(
            logs, self._config.since, open_links, self._views
        )
        if every:
            writer.trigger(processingTime=every).start().awaitTermination()
        else:
            run_available_now(writer)
        return SUCCESS

    def verify(self) -> int:
        """Compare the views with a rebuild and publish the differences in <output>/differences."""
        differences = {
            view.name: find_mismatches(
                view.stored, evaluate(view.link, view.columns), view.link.keys
            )
            for view in self._stored_views()
        }
        published = self._config.store(self._spark, "differences").publish(differences)
        counts = {name: published.read(name).count() for name in differences}
        logger.info("key combinations that differ: %s", counts)
        return VIEWS_DIFFER if any(counts.values()) else SUCCESS

    def _stored_views(self) -> list[View]:
        version = self._views.latest()
        return [
            View(link, version.read(link.name), self._config.columns.get(link.name))
            for link in _target_links(self._workflow)
        ]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    config_path = options.pop("config")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            return command(
                Commands(spark, JobConfig.read(spark, config_path)), **options
            )
    except JoinwaveError as error:
        logger.error("%s", error)
        return FAILURE


def _target_links(workflow: Workflow) -> list[Link]:
    return [link for link in workflow.links if not is_intermediate(link)]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="joinwave", description=__doc__)
    subcommands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.add_argument("config", help="path of the JSON configuration")
        subcommand.set_defaults(command=command)
        return subcommand

    add(Commands.check)
    run = add(Commands.run)
    run.add_argument(
        "--until", type=datetime.fromisoformat, help="ignore changes from this time on"
    )
    run.add_argument(
        "--max-rounds", type=int, help="fail if this round still finds keys"
    )
    run.add_argument(
        "--ignore-stored",
        action="store_true",
        help="join earlier targets again instead of reading them",
    )
    batches = add(Commands.catch_up)
    batches.add_argument(
        "--before", type=date.fromisoformat, help="leave out this day and later ones"
    )
    add(Commands.rebuild)
    refresh = add(Commands.refresh)
    refresh.add_argument(
        "--until", type=datetime.fromisoformat, help="stop at this time instead of now"
    )
    for command in (batches, refresh):
        command.add_argument(
            "--overlap-days",
            dest="overlap",
            type=lambda days: timedelta(days=float(days)),
            default=DEFAULT_OVERLAP,
            help=f"how far before the saved cutoff to look for late log rows (default: {DEFAULT_OVERLAP.days})",
        )
    refresh.add_argument(
        "--rebuild-above",
        type=float,
        help="rebuild a view if more than this share is affected",
    )
    add(Commands.stream).add_argument(
        "--every", help="keep running, with a batch every interval such as '10 minutes'"
    )
    add(Commands.verify)
    return parser
