"""Physical plan tests for column pruning, predicate pushdown and keeping payloads out of shuffles."""

import io
import re
from contextlib import redirect_stdout

import pytest

from logmirror.audit.completeness import find_committed_undelivered
from logmirror.catalog import table_jobs
from logmirror.sinks.delivery import Sender
from logmirror.sources.tables import read_table, read_tables

JOBS = table_jobs()


def operators(df):
    """Return the description of each operator in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.split(r"\n\(\d+\) ", output.getvalue())[1:]


def named(prefix, df):
    return [operator for operator in operators(df) if operator.startswith(prefix)]


@pytest.mark.parametrize("name", ["adapter_default", "adapter_json", "adapter_by_name"])
def test_column_adapters_use_no_shuffles_or_python_udfs(spark, sample, name):
    operator_types = {
        operator.split()[0] for operator in operators(JOBS[name](spark, sample))
    }
    assert operator_types <= {"Scan", "ColumnarToRow", "Project"}


@pytest.mark.parametrize(
    "name",
    ["offset_ranges", "delivery_latency", "early_commits", "rate_limited_schedule"],
)
def test_offset_and_timing_jobs_prune_payload_columns(spark, sample, name):
    scans = named("Scan parquet", JOBS[name](spark, sample))
    assert scans and not any(re.search("record_value|body", scan) for scan in scans)


@pytest.mark.parametrize(
    "name",
    ["delivery_latency", "key_scatter", "early_commits", "rate_limited_schedule"],
)
def test_unbounded_tables_are_not_broadcast_even_when_small(spark, sample, name):
    assert not named("Broadcast", JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "pack_events",
        "packet_manifest",
        "dedupe_deliveries",
        "target_records",
        "missing_deliveries",
        "replay_ranges",
        "consumer_lag",
    ],
)
def test_payload_columns_are_not_shuffled(either_scale, sample, name):
    shuffles = named("Exchange", JOBS[name](either_scale, sample))
    assert shuffles and not any(
        re.search(r"\b(record_value|body)#", shuffle) for shuffle in shuffles
    )


@pytest.mark.parametrize("name", ["decode_string", "decode_long", "topic_subscribe"])
def test_topic_filters_are_pushed_down(spark, sample, name):
    scans = "".join(named("Scan parquet", JOBS[name](spark, sample)))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(topic", scans)


def shuffles_only_bloom_filtered_payloads(df):
    """Check that payloads are shuffled, with a Bloom filter between each payload scan and its shuffle."""

    def visit(node, is_shuffled, checks):
        description = node.simpleString(100)
        if node.nodeName() == "Exchange" and re.search(
            r"\b(record_value|body)#", node.output().toString()
        ):
            is_shuffled = True
        elif (
            node.nodeName().startswith("BroadcastHashJoin")
            and "screen_word" in description
            and "LeftSemi" in description
        ):
            checks.append(True)
            return
        elif (
            node.nodeName().startswith("Scan")
            and is_shuffled
            and "record_value" in node.output().toString()
        ):
            checks.append(False)
        for index in range(node.children().size()):
            visit(node.children().apply(index), is_shuffled, checks)

    visit(
        df._jdf.queryExecution().executedPlan().initialPlan(),
        False,
        filter_checks := [],
    )
    return filter_checks and all(filter_checks)


def test_large_lookup_shuffles_only_bloom_filtered_payloads(as_if_large, sample):
    tables = read_tables(
        as_if_large, sample, "log_records", "hub_deliveries", "offset_commits"
    )
    assert shuffles_only_bloom_filtered_payloads(find_committed_undelivered(*tables))
    assert not shuffles_only_bloom_filtered_payloads(tables[0].repartition("topic"))


def test_batch_without_duplicates_is_not_cached_or_fully_shuffled(spark, sample):
    sendable_df = (
        Sender(None, None, "job")
        .outgoing_once(read_table(spark, sample, "log_records"), 0)
        .sendable
    )
    assert shuffles_only_bloom_filtered_payloads(sendable_df) and not named(
        "InMemory", sendable_df
    )
