"""Streaming test helpers and a file-backed test topic. All messages are synthetic."""

from itertools import count

import pyarrow.parquet as pq

from tablekit.sources.topics import RECORD_SCHEMA, FolderTopic
from tests.support import arrow_table, at


def crash(*_):
    raise RuntimeError("crash made up for the test")


def count_fetched_rows(job, topic):
    """Run a job until it has caught up and return its input row count, including re-reads."""
    query = job.start(topic, until_caught_up=True)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


class Deliveries:
    def __init__(self, base_dir):
        self.folder = base_dir / "topic"
        self.folder.mkdir()
        self.topic = FolderTopic(str(self.folder))
        self._serials = count()

    def add(self, *records):
        staging_path = self.folder / "_draft"
        pq.write_table(arrow_table(records, RECORD_SCHEMA), staging_path)
        staging_path.rename(self.folder / f"{next(self._serials)}.parquet")

    def add_payloads(self, *payloads, second=0):
        self.add(
            *(
                (0, next(self._serials), 1, text, at(second), at(second))
                for text in payloads
            )
        )

    def run(self, job, **options):
        job.start(self.topic, until_caught_up=True, **options).awaitTermination()
