"""Helpers for feeding test data to a stream one batch at a time."""

import itertools

from plinth import Warehouse
from tests.builders import write_rows


class StreamFeed:
    """Writes files to a stream's inbox and resumes the stream after each one."""

    def __init__(self, spark, seed, folder, job):
        self.warehouse = Warehouse(spark, seed, str(folder / "warehouse"))
        self.inbox = folder / "inbox"
        self.job = job
        self.numbers = itertools.count()

    def drop(self, rows):
        write_rows(
            self.inbox / f"{next(self.numbers)}.parquet", self.job.reads.name, rows
        )

    def resume(self, job=None):
        (job or self.job).start(self.warehouse, str(self.inbox)).awaitTermination()
        return self.warehouse.snapshot()

    def deliver(self, *batches):
        for rows in batches:
            self.drop(rows)
            self.resume()
        return self.warehouse.snapshot()


def split_into_ranges(rows, order_column, num_batches):
    """Range-partition ``rows`` by ascending ``order_column``, keeping input order in each batch."""
    values = sorted({row[order_column] for row in rows})
    batch_by_value = {
        value: rank * num_batches // len(values) for rank, value in enumerate(values)
    }
    return [
        [row for row in rows if batch_by_value[row[order_column]] == batch]
        for batch in range(num_batches)
    ]
