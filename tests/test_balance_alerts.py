import os
import time
from decimal import Decimal
from ledgerlake.streaming import balance_alerts

COLUMNS = "delivery_id long, JournalCode string, EcritureNum string, line_no long, Debit string, Credit string"


def test_an_entry_gives_one_alert_also_across_a_restart(spark, scratch):
    """Made-up lines: entry 1 balances in a later batch, entry 2 and the one without a number never do."""
    feed, out, checkpoint = (os.path.join(scratch, n) for n in ("feed", "out", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(list(rows), COLUMNS).coalesce(1).write.mode("append").parquet(feed)

    def run(until, wait_seconds):
        query = balance_alerts.start_balance_alerts(spark.readStream.schema(COLUMNS).parquet(feed), out, checkpoint, wait_seconds, "0 seconds")
        until(query)
        query.stop()

    def alerts():
        return sorted((str(r.EcritureNum), r.lines, r.gap) for r in balance_alerts.read_alerts(spark, out).collect())

    def wait(done):
        end = time.time() + 60
        while not done() and time.time() < end:
            time.sleep(0.5)

    def has_read(rows):
        # The job goes on without new lines, as timers may end, so it never counts as finished.
        return lambda query: wait(lambda: sum(p["numInputRows"] for p in query.recentProgress) >= rows)

    arrive((1, "VTE", "1", 2, "10", "0"), (1, "VTE", "2", 5000, "7,5", "0"), (1, None, None, 9, "0", "1"))
    run(has_read(3), wait_seconds=25)
    assert alerts() == []
    arrive((1, "VTE ", "1", 3, "0", "10"), (1, "VTE", "2", 5000, "7,5", "0"))
    run(lambda query: wait(lambda: len(alerts()) == 2), wait_seconds=25)
    expected = [("2", 1, Decimal("7.5")), ("None", 1, Decimal(-1))]
    assert alerts() == expected
    arrive((1, "VTE", "2", 5000, "7,5", "0"))
    run(has_read(1), wait_seconds=0)
    assert alerts() == expected


def test_state_is_read_and_written_once_for_many_entries():
    """Made-up lines of 500 entries, every second one unbalanced; each line comes twice."""
    class State:
        value, updates = None, 0

        def get(self):
            return self.value

        def update(self, value):
            self.value, self.updates = value, self.updates + 1

    class Handle:
        state, timers = State(), []

        def getValueState(self, *_):
            return self.state

        def registerTimer(self, end):
            self.timers.append(end)

    class Times:
        def getCurrentProcessingTimeInMs(self):
            return 1000

        def getExpiryTimeInMs(self):
            return 3000

    watch, handle = balance_alerts._EntryWatch(2000), Handle()
    watch.init(handle)
    rows = [(1, "VTE", str(n), 2 * n + side, Decimal(side or n % 2 - 1), 7) for n in range(500) for side in (0, 1)] * 2
    assert list(watch.handleInputRows((7,), iter(rows), Times())) == []
    assert (handle.state.updates, handle.timers) == (1, [3000])
    alerts = list(watch.handleExpiredTimer((7,), Times(), Times()))
    assert {(r.EcritureNum, r.lines, r.gap) for r in alerts} == {(str(n), 2, Decimal(1)) for n in range(1, 500, 2)}
    assert list(watch.handleExpiredTimer((7,), Times(), Times())) == []
