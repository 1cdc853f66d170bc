"""What jobs have sent through their shuffles, read from the plans as they ran."""

from typing import NamedTuple
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int


def _scala_seq_to_list(sequence):
    return [sequence.apply(place) for place in range(sequence.size())]


def _iter_exchanges(node):
    name = node.nodeName()
    if name == "Exchange":
        yield node
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name == "ReusedExchange":
        children = [node.child()]
    else:
        children = (
            [node.plan()]
            if name.endswith("QueryStage")
            else _scala_seq_to_list(node.children())
        )
    for child in children:
        yield from _iter_exchanges(child)


def run_and_capture_shuffles(job, *arguments):
    """Run a job, and give its result and each shuffle behind that and behind all that it stored on the way."""
    ran, store = [], DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", lambda frame: ran.append(frame) or store(frame)
    ):
        result = job(*arguments).checkpoint()
    nodes = {
        node.id(): node
        for frame in ran
        for node in _iter_exchanges(frame._jdf.queryExecution().executedPlan())
    }
    return result, [
        Shuffle(
            {c.name() for c in _scala_seq_to_list(node.output())},
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes.values()
    ]


def count_shuffled_rows(shuffles, *columns):
    """How many rows were shuffled with any of the columns."""
    return sum(shuffle.rows for shuffle in shuffles if shuffle.columns & set(columns))
