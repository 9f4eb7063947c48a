"""Late journal entries are replayed immediately from saved state and emit allocation deltas."""

import random
from collections import Counter

from plinth import Warehouse
from plinth.lifecycle.replay import Replay
from plinth.streaming import deliveries, history
from plinth.streaming.upkeep import trim_histories
from tests import paper_ledger
from tests.builders import event, collect_by_key, collect_rows, template, write_tables
from tests.comparison import assert_same_rows
from tests.feeds import StreamFeed


def test_ledger_matches_full_replay_after_each_batch(spark, messy, messy_dir, tmp_path):
    rng = random.Random(1)
    delayed = [
        r | {"batch_no": rng.randint(r["batch_no"], 3)}
        for r in messy["ledger_deliveries"]
    ]
    batches = [[row for row in delayed if row["batch_no"] == n] for n in (1, 2, 3)]
    feed = StreamFeed(spark, messy_dir, tmp_path, deliveries.LEDGER_CORRECTIONS)
    # Batch 2 is split across two deliveries; its second part arrives with batch 3.
    after = feed.deliver(batches[0], batches[1][:300], batches[1][300:] + batches[2])

    expected, previous, delivered_seqs = {}, Counter(), set()
    for batch_no, batch in enumerate(batches, start=1):
        delivered_seqs |= {row["seq"] for row in batch}
        events = [row for row in messy["ledger_events"] if row["seq"] in delivered_seqs]
        accounts, units = paper_ledger.replay_journal(
            events, messy["schedule_templates"]
        )
        current = Counter(
            {
                (seq, key, n): amount
                for key, a in accounts.items()
                for seq, n, amount in a.allocations
            }
        )
        for key in current | previous:
            if current[key] != previous[key]:
                expected[batch_no, *key] = current[key] - previous[key], current[key]
        previous = current

    changes = deliveries.allocation_changes(after)
    assert (
        collect_by_key(changes, tuple(changes.columns[:4]), "delta", "allocated_amount")
        == expected
    )
    assert any(delta < 0 for delta, _ in expected.values())

    state = history.ledger_state(after)
    assert collect_by_key(state, "booking_id", *state.columns[1:]) == {
        key: (
            a.status,
            a.agreement,
            a.received,
            a.total_paid,
            a.allocated,
            a.open_steps,
        )
        for key, a in accounts.items()
    }
    instalments = history.get_current_instalments(after)
    assert collect_by_key(
        instalments, ("booking_id", "instalment_no"), "status", "due_date"
    ) == {
        (key, n): (inst.status, inst.due_date)
        for key, account in accounts.items()
        for n, inst in account.steps.items()
    }
    allocations, status_writes = (
        history.drop_superseded(after[name], after[history.STATES])
        for name in (history.ALLOCATIONS, history.STATUS_WRITES)
    )
    assert (
        collect_by_key(allocations, tuple(changes.columns[1:4]), "allocated_amount")
        == current
    )
    unit_writes = collect_rows(status_writes.filter("entity = 'unit'").orderBy("seq"))
    assert {row["unit_id"]: row["status"] for row in unit_writes} == units


def test_replays_only_events_after_last_saved_state(spark, tmp_path, monkeypatch):
    terms = {"booking_price": 100, "schedule_template": "Halves"}
    journal = [event(1, 1, "booking", **terms), event(2, 2, "booking", **terms)]
    journal += [event(seq, 1, "payment", amount=20) for seq in (5, 10, 20, 25, 27, 30)]
    journal.append(event(31, 2, "payment", amount=5))
    seed_data = {
        "ledger_events": journal,
        "schedule_templates": template("Halves", 50, 50),
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, **seed_data))
    replayed_seqs = []
    original_replay = Replay.of

    def replay_spy(events, accounts):
        replayed_seqs.append(set(collect_by_key(events, "seq")))
        return original_replay(events, accounts)

    monkeypatch.setattr(Replay, "of", replay_spy)
    for batch in "1, 2, 10", "20, 30, 31", "25", "27":
        entries = warehouse.snapshot()["ledger_events"].filter(f"seq IN ({batch})")
        after = warehouse.run(history.advance_ledger, entries)
    assert replayed_seqs == [{1, 2, 10}, {20, 30, 31}, {20, 25, 30}, {25, 27, 30}]
    allocations = history.drop_superseded(
        after[history.ALLOCATIONS], after[history.STATES]
    )
    assert collect_by_key(
        allocations, ("seq", "instalment_no"), "allocated_amount"
    ) == {
        (10, 1): 20,
        (20, 1): 20,
        (25, 1): 10,
        (25, 2): 10,
        (27, 2): 20,
        (30, 2): 20,
        (31, 1): 5,
    }

    trimmed = warehouse.run(trim_histories, 1)
    assert collect_by_key(trimmed[history.STATES], "booking_id", "last_seq") == {
        1: 30,
        2: 31,
    }
    assert_same_rows(trimmed[history.ALLOCATIONS], allocations)
    after = warehouse.run(
        history.advance_ledger, trimmed["ledger_events"].filter("seq = 5")
    )
    allocations = history.drop_superseded(
        after[history.ALLOCATIONS], after[history.STATES]
    )
    totals = collect_by_key(
        allocations.groupBy("seq").sum("allocated_amount").toDF("seq", "sum"),
        "seq",
        "sum",
    )
    assert totals == dict.fromkeys([5, 10, 20, 25, 27], 20) | {31: 5}
