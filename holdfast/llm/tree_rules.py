"""Parse fitted MLlib trees into decision rules and compile them to SQL expressions."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Condition(NamedTuple):
    """A threshold predicate: ``feature > cut`` if ``above`` is true, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float


@dataclass(frozen=True)
class Split:
    """An internal tree node whose children are splits or leaf values."""

    feature: str
    cut: float
    low: "Split | float"
    high: "Split | float"


def parse_trees(debug_string: str, features: Sequence[str]) -> list[Split | float]:
    """Parse an ensemble's ``toDebugString``, which lists nodes depth first. Features must be continuous."""
    nodes = iter(_NODE_PATTERN.findall(debug_string))

    def parse_node(
        feature_index: str, threshold: str, leaf_value: str
    ) -> Split | float:
        if leaf_value:
            return float(leaf_value)
        return Split(
            features[int(feature_index)],
            float(threshold),
            parse_node(*next(nodes)),
            parse_node(*next(nodes)),
        )

    return [parse_node(*root) for root in nodes]


def iter_decision_paths(
    tree: Split | float, prefix: tuple[Condition, ...] = ()
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions on the path to each non-root node, sorted so that equivalent rules compare equal."""
    if isinstance(tree, Split):
        for above, child in ((False, tree.low), (True, tree.high)):
            inherited = (
                cond
                for cond in prefix
                if (cond.feature, cond.above) != (tree.feature, above)
            )
            path = tuple(sorted((*inherited, Condition(tree.feature, above, tree.cut))))
            yield path
            yield from iter_decision_paths(child, path)


def tree_sql(tree: Split | float, struct: str) -> str:
    """Build SQL for the tree's prediction, reading features from the fields of ``struct``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({struct}.{tree.feature} <= {tree.cut!r}D, {tree_sql(tree.low, struct)}, {tree_sql(tree.high, struct)})"
