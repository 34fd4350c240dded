"""Command-line interface for running one mirror, the submitted mirrors, or any job on a directory of tables."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields

import pandas as pd

from logmirror.catalog import table_jobs
from logmirror.errors import JobRefused, UndeliverableRecord
from logmirror.operators.adapters import BUILT_IN_ADAPTERS
from logmirror.operators.events import ERROR_ACTIONS, Policy
from logmirror.plans.jobs import MirrorJob, plan_job
from logmirror.session import build_session
from logmirror.sinks.folders import run_folder
from logmirror.sources.tables import read_tables
from logmirror.streaming.live import mirror_live_endpoints, start_live_mirror
from logmirror.streaming.mirror import Mirror
from logmirror.streaming.stored_log import StoredLogReader

EXIT_HALTED = 1
EXIT_REFUSED = 2

DATA_DIR_HELP = "the folder that holds the tables, each as NAME.parquet"
WORK_DIR_HELP = "the shared folder for checkpoints and outputs; a later run there goes on where this one ended"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = build_parser().parse_args(arguments)
    try:
        options.command(options)
    except JobRefused as error:
        print(f"refused ({error.status}): {error}", file=sys.stderr)
        return EXIT_REFUSED
    except UndeliverableRecord as record_error:
        print(f"halted without committing the batch: {record_error}", file=sys.stderr)
        return EXIT_HALTED
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logmirror",
        description="Mirror event logs into a hub, and audit, monitor and size the mirror.",
        epilog="@FILE reads further arguments from a file, one per line, which keeps secrets out of process listings.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    mirror = commands.add_parser(
        "mirror", help="mirror topics into one hub", argument_default=argparse.SUPPRESS
    )
    _add_job_arguments(mirror)
    mirror.add_argument(
        "--data-dir",
        help="drain the stored log in this folder, in place of reading live brokers",
    )
    mirror.add_argument(
        "--follow",
        action="store_true",
        help="keep reading a stored log as it grows, until stopped",
    )
    mirror.add_argument("--work-dir", help=WORK_DIR_HELP)
    mirror.set_defaults(command=_cmd_mirror, data_dir=None, follow=False, work_dir=None)

    submitted = commands.add_parser(
        "submitted",
        help="run all sound jobs of mirror_jobs between their live endpoints",
    )
    submitted.add_argument("--data-dir", required=True, help=DATA_DIR_HELP)
    submitted.add_argument("--work-dir", help=WORK_DIR_HELP)
    submitted.set_defaults(command=_cmd_submitted)

    run = commands.add_parser("run", help="run one job on a folder of tables")
    run.add_argument(
        "job", choices=table_jobs(), metavar="JOB", help="a name that 'list' shows"
    )
    run.add_argument("--data-dir", required=True, help=DATA_DIR_HELP)
    run.add_argument("--work-dir", help=WORK_DIR_HELP)
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run.set_defaults(command=_cmd_run)

    commands.add_parser("list", help="list the jobs that 'run' knows").set_defaults(
        command=_cmd_list
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    """Add one option for each field of :class:`MirrorJob`, stored under the field's name."""
    add = parser.add_argument
    add(
        "--duration",
        dest="batch_duration",
        required=True,
        type=duration,
        help="the time between batches, such as 5s",
    )
    add(
        "--topics",
        required=True,
        type=_split_comma_list,
        help="the topics to read, separated by commas",
    )
    add(
        "--hub-name",
        "--eh-name",
        required=True,
        help="the hub that receives all topics",
    )
    add(
        "--hub-conn",
        "--eh-conn",
        help="the hub's connection string; without it a stored log goes to a hub table",
    )
    add(
        "--hub-client",
        help="module:attribute of your own client, which is opened with the hub's address",
    )
    add("--broker-list", help="the brokers, separated by commas")
    add("--zookeeper", help="the coordinator's address")
    add("--group-id", help="the name under which offsets are committed")
    add(
        "--adapter",
        "--adapter-object",
        help=f"one of {', '.join(BUILT_IN_ADAPTERS)}, or module:attribute",
    )
    add(
        "--settings",
        "--kafka-params-object",
        help="module:attribute of a map of source settings, or of its maker",
    )
    add("--compression", help="gzip, to compress each event")
    add(
        "--force",
        action="store_true",
        help="skip the validation of settings, at the risk of losing records",
    )
    add(
        "--max-bytes",
        type=int,
        help=f"the packet limit (default {MirrorJob.max_bytes})",
    )
    add(
        "--event-overhead",
        type=int,
        help="the framing bytes that each event adds to a packet",
    )
    add(
        "--max-batch-records",
        type=int,
        help="the most records that one micro-batch takes from live brokers",
    )
    add(
        "--max-task-records",
        type=int,
        help="the most records that one task takes from live brokers",
    )
    add(
        "--starting-offsets",
        help='where a new live mirror begins, as JSON: {"topic": {"partition": offset}}',
    )
    add(
        "--drop-repeats",
        action="store_true",
        help="send a record once even if a batch holds it several times",
    )
    add(
        "--kept-commits",
        type=int,
        help="discard this run's older commits beyond this number (default: keep all)",
    )
    for field in fields(Policy):
        flag = "--on-" + field.name.replace("_", "-")
        add(
            flag,
            dest=field.name,
            choices=ERROR_ACTIONS,
            help=f"what to do with such a record (default {field.default})",
        )


def duration(text: str) -> str:
    """Normalise a duration such as ``1.5s`` or ``2 minutes`` to a millisecond string that a job accepts."""
    return f"{pd.Timedelta(text) // pd.Timedelta(milliseconds=1)}ms"


def _split_comma_list(text: str) -> list[str]:
    return [item for item in text.split(",") if item]


def job_from_options(options: argparse.Namespace) -> MirrorJob:
    """Build a :class:`MirrorJob` from the parsed options of the ``mirror`` command."""

    def get_kwargs(cls: type) -> dict:
        return {
            field.name: getattr(options, field.name)
            for field in fields(cls)
            if field.name in options
        }

    return MirrorJob(**get_kwargs(MirrorJob), policy=Policy(**get_kwargs(Policy)))


def _cmd_mirror(options: argparse.Namespace) -> None:
    job = job_from_options(options)
    is_live = options.data_dir is None
    plan = plan_job(job, is_live)
    spark = build_session()
    if is_live:
        mirror, query = start_live_mirror(spark, plan, options.work_dir)
        mirror.wait_for(query)
    else:
        hub = plan.remote_hub(from_brokers=False) if job.hub_conn else None
        mirror = Mirror(plan, run_folder(spark, options.work_dir), hub)
        reader = StoredLogReader([mirror], mirror.folder, options.data_dir)
        if options.follow:
            reader.wait_for(reader.follow())
        else:
            reader.catch_up()
    print(f"batches committed in {mirror.folder.path}: {mirror.commits.n_writes()}")


def _cmd_submitted(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = read_tables(spark, options.data_dir, "mirror_jobs", "consumer_settings")
    running_mirrors = mirror_live_endpoints(*tables, options.work_dir)
    if not running_mirrors:
        raise JobRefused("bad_arguments", "no submitted job can run")
    try:
        spark.streams.awaitAnyTermination()
    finally:
        # Fail the application as soon as any mirror fails, propagating that mirror's original error.
        for mirror, query in running_mirrors.values():
            if not query.isActive:
                mirror.wait_for(query)


def _cmd_run(options: argparse.Namespace) -> None:
    job = table_jobs()[options.job]
    kwargs = (
        {"work_dir": options.work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _cmd_list(options: argparse.Namespace) -> None:
    for name, job in sorted(table_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
