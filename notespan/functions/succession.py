"""Link each nodule observation to its predecessor within one chunk of a patient's history.

Observations are matched against the latest earlier report with unclaimed observations; any still
unmatched fall back to older reports in turn. Older data therefore cannot change a link within a
chunk, so chunks can be linked independently, leaving only track endpoints to link across chunks.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value with the UDF, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match distance is the absolute log ratio of the sizes, padded because small nodules are measured
# less precisely, plus penalties for conflicting textures or a missing lobe.
PADDING_MM = 2
TEXTURE_MISMATCH_PENALTY = 0.6
MISSING_LOBE_PENALTY = 0.5

# Nodules that grow together keep their size rank, so a rank change incurs a small penalty.
RANK_MISMATCH_PENALTY = 0.1

# Maximum distance between observations of the same nodule in different reports.
MAX_MATCH_DISTANCE = 0.8

# The only observation attributes used for matching, apart from report order.
MATCH_FIELDS = ("lobe", "texture", "size_mm", "place")

_LINKS_ARROW_TYPE = pa.list_(
    pa.struct({"node": pa.string(), "parent": pa.string(), "claims": pa.bool_()})
)


def link_observations(observations: Column) -> Column:
    """Link an array of observations, returning an array of ``node``, ``parent`` and ``claims``.

    Each observation has an ``id``, its report's ``position``, the `MATCH_FIELDS`, and two flags:
    ``seeks`` (needs a parent within its ``tolerance``) and ``offers`` (is a candidate parent). A
    link claims the parent, removing it from the candidates, unless only the parent has a lobe. In
    that case the parent remains a candidate for later reports.
    """

    def link_batch(histories: pa.Array) -> pa.Array:
        return pa.array(
            [list(link(history.as_py())) for history in histories], _LINKS_ARROW_TYPE
        )

    schema = "array<struct<node: string, parent: string, claims: boolean>>"
    return arrow_udf(link_batch, schema)(observations)


def link(observations: list[dict]) -> Iterator[tuple[str, str, bool]]:
    """Yield links for one array, closest matches first per report pair. See `link_observations`."""
    reports, candidate_pools = defaultdict(list), []
    for obs in observations:
        reports[obs["position"]].append(obs)
    for _, report_observations in sorted(reports.items()):
        unmatched = {obs["id"]: obs for obs in report_observations if obs["seeks"]}
        for candidates in reversed(candidate_pools):
            if not unmatched:
                break
            yield from _match_one_to_one(unmatched, candidates)
        new_candidates = {
            obs["id"]: obs for obs in report_observations if obs["offers"]
        }
        candidate_pools = [*filter(None, candidate_pools), new_candidates]


def _match_one_to_one(
    unmatched: dict, candidates: dict
) -> Iterator[tuple[str, str, bool]]:
    """Greedily match one-to-one, removing matched observations and claimed parents in place."""
    pairs = (
        (_match_distance(unmatched[a], candidates[b]), a, b)
        for a in unmatched
        for b in candidates
    )
    matched_parents = set()
    for _, node, parent in sorted(
        p for p in pairs if p[0] <= unmatched[p[1]]["tolerance"]
    ):
        if node in unmatched and parent not in matched_parents:
            matched_parents.add(parent)
            claims_parent = bool(
                unmatched.pop(node)["lobe"] or not candidates[parent]["lobe"]
            )
            if claims_parent:
                del candidates[parent]
            yield node, parent, claims_parent


def _match_distance(a: dict, b: dict) -> float:
    def has_conflict(field: str) -> bool:
        return None not in (a[field], b[field]) and a[field] != b[field]

    if has_conflict("lobe"):
        return math.inf
    return (
        abs(math.log((a["size_mm"] + PADDING_MM) / (b["size_mm"] + PADDING_MM)))
        + TEXTURE_MISMATCH_PENALTY * has_conflict("texture")
        + MISSING_LOBE_PENALTY * (None in (a["lobe"], b["lobe"]))
        + RANK_MISMATCH_PENALTY * has_conflict("place")
    )
