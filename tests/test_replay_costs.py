"""Test that journal batches are joined without a broadcast, regardless of compressed size."""

from plinth.lifecycle.replay import (
    Replay,
    build_opening_accounts,
    build_opening_instalments,
)
from plinth.sources.scratch import materialize
from plinth.sources.snapshots import open_tables
from plinth.streaming.history import ENTRIES
from plinth.streaming.journal import filter_unprocessed
from tests.costs import costs


def test_filter_unprocessed_does_not_collect_applied_entries_to_driver(spark):
    applied = materialize(spark.range(400_000).toDF("seq"), "applied")
    with costs(spark) as metrics:
        assert (
            filter_unprocessed(
                {ENTRIES: applied}, spark.range(400_005).toDF("seq")
            ).count()
            == 5
        )
    assert metrics["to_driver"] < 500_000


def test_replay_does_not_broadcast_accounts_or_instalments(spark, messy_dir, capsys):
    tables = open_tables(spark, messy_dir)
    journal = tables["ledger_events"]
    templates = tables["schedule_templates"]
    accounts = materialize(build_opening_accounts(journal, templates), "accounts")
    opening_instalments = materialize(
        build_opening_instalments(accounts, templates), "instalments"
    )
    replay = Replay.of(journal, accounts)
    replay.allocations(replay.instalments(opening_instalments)).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
