"""Track nodules across a patient's reports and across chains of comparison exams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
)

from notespan.analytics.facts import LARGEST_SIZE, LUNG_MENTIONS
from notespan.functions import succession
from notespan.functions.matching import least_change, nodule_observations
from notespan.functions.sql import let
from notespan.operators.current import current_facts
from notespan.operators.graphs import find_roots
from notespan.operators.joins import lookup
from notespan.operators.ranking import top_n_per_group
from notespan.operators.sequences import with_position
from notespan.sources.scratch import materialize

# Spark and Python may round the same match distance differently, but by far less than this.
_ROUNDING_TOLERANCE = 1e-9


def assign_nodule_ids(
    reports: DataFrame, exams: DataFrame, stretch: int = 256
) -> DataFrame:
    """Assign each lung nodule measurement the id of the physical nodule it describes.

    Within a report, a summary mention is linked to the most similar nodule in the body. A report's
    nodules are then matched one-to-one with the patient's known nodules, regardless of when those
    were last mentioned, unless they are described as new or have changed too much. ``nodule_id`` is
    the id of the nodule's first mention, so it stays stable as further reports arrive. ``link``
    records how the id was assigned: ``first``, ``same_report`` or ``earlier_report``.

    Each patient history is split into chunks of ``stretch`` reports, matched in separate tasks.
    The chunk size does not affect the result; see `notespan.functions.succession`.

    A missing patient id or exam time is filled in from the exam registry. A report that still
    lacks either is not linked to other reports.
    """
    if stretch < 2:
        raise ValueError("A stretch has at least two reports.")
    registry = exams.selectExpr(
        "exam_sid", "patient_sid AS patient", "exam_at AS time"
    ).distinct()
    measured_reports = current_facts(reports, LUNG_MENTIONS).where("size(mentions) > 0")
    enriched_reports = lookup(
        measured_reports,
        registry,
        "exam_sid",
        spread_by="report_sid",
        key_source=reports,
    )
    report_mentions = materialize(
        enriched_reports.selectExpr(
            "report_sid",
            "coalesce(patient_sid, patient) AS patient_sid",
            "coalesce(exam_at, time) AS exam_at",
            "mentions",
        )
    )
    mentions = report_mentions.selectExpr(
        "report_sid", "patient_sid", "exam_at", "inline(mentions)"
    )
    has_patient_and_time = "patient_sid IS NOT NULL AND exam_at IS NOT NULL"
    links = _link_to_earlier_reports(
        report_mentions.where(has_patient_and_time), stretch
    ).union(
        mentions.where(f"restates IS NOT NULL OR NOT ({has_patient_and_time})").select(
            "id", "restates"
        )
    )
    return mentions.join(find_roots(links), expr("id = node")).selectExpr(
        "report_sid",
        "note_type",
        "phrase_no",
        "end_pos",
        "patient_sid",
        "to_date(exam_at) AS exam_date",
        "lobe",
        "texture",
        "size_mm",
        "root AS nodule_id",
        """CASE WHEN hops = 0 THEN 'first' WHEN restates IS NULL THEN 'earlier_report'
            ELSE 'same_report' END AS link""",
    )


def _link_to_earlier_reports(report_mentions: DataFrame, stretch: int) -> DataFrame:
    """Return each observation with its parent from an earlier report, if any.

    The first pass links each observation to the latest compatible nodule, which is wrong when a
    nodule reappears alongside a similar one. The second pass therefore rejects any candidate that
    is a worse match than a nodule the first pass left unmatched. Nodules with an unknown lobe are
    tried last.
    """
    order_cols = ["exam_at", "report_sid"]
    visits = report_mentions.selectExpr(
        "patient_sid", *order_cols, f"{nodule_observations('mentions')} AS seen"
    )
    numbered_visits = with_position(visits, "patient_sid", order_cols)
    tolerance = f"{succession.MAX_MATCH_DISTANCE}D AS tolerance"
    observations = materialize(
        numbered_visits.selectExpr("patient_sid", "position", "inline(seen)", tolerance)
    )

    def build_links(df: DataFrame, parent_condition: str) -> DataFrame:
        flagged = df.selectExpr(
            "*", "NOT is_new AS seeks", f"{parent_condition} AS offers"
        )
        return _links_by_stretch(flagged, flagged, stretch)

    initial_links = build_links(observations, "lobe IS NOT NULL")
    known_lobe_links = build_links(
        materialize(_tighten_tolerances(observations, initial_links, stretch)),
        "lobe IS NOT NULL",
    )
    unknown_lobe_links = build_links(
        materialize(observations.join(known_lobe_links, expr("id = node"), "anti")),
        "lobe IS NULL",
    )
    links = observations.join(
        known_lobe_links.union(unknown_lobe_links), expr("id = node"), "left"
    )
    return links.selectExpr("id AS node", "parent")


def _tighten_tolerances(
    observations: DataFrame, initial_links: DataFrame, stretch: int
) -> DataFrame:
    """Cap each observation's tolerance at its distance to the closest nodule its report omitted.

    A chunk receives only a summary of earlier chunks: each distinct combination of match fields,
    and the position (``until``) up to which some nodule with those values stays unmatched.
    """
    successors = initial_links.where("claims").join(observations, expr("node = id"))
    intervals = observations.join(
        successors.selectExpr("parent AS id", "position AS until"), "id", "left"
    )
    chunk_index = expr(f"position div {stretch}")
    intervals = materialize(
        intervals.fillna({"until": 1 << 62}).withColumn("part", chunk_index)
    )

    group_cols = ["patient_sid", *succession.MATCH_FIELDS]
    is_skipped = "lobe IS NOT NULL AND until > position + 1"
    chunk_window = Window.partitionBy(*group_cols).orderBy("part")
    summaries = (
        intervals.where(is_skipped)
        .groupBy(*group_cols, "part")
        .agg(F.max("until").alias("until"))
    )
    summaries = summaries.withColumns(
        {
            "until": F.max("until").over(chunk_window),
            "next_part": lead("part").over(chunk_window),
        }
    )
    last_chunks = (
        intervals.where("part > 0")
        .groupBy("patient_sid")
        .agg(F.max("part").alias("last_part"))
    )
    carried_forward = (
        lookup(summaries, last_chunks, "patient_sid", "inner", spread_by="part")
        .withColumn("reach", expr(f"least(next_part, last_part, until div {stretch})"))
        .where("reach > part")
        .selectExpr(
            *group_cols,
            "until",
            "-1L AS position",
            "explode(sequence(part + 1, reach)) AS part",
        )
    )

    skipped_struct = when(
        expr(is_skipped), struct("position", "until", *succession.MATCH_FIELDS)
    )
    observation_struct = when(col("id").isNotNull(), struct(*observations.columns))
    chunks = intervals.unionByName(carried_forward, allowMissingColumns=True).groupBy(
        "patient_sid", "part"
    )
    aggregated = chunks.agg(
        collect_list(skipped_struct).alias("rivals"),
        collect_list(observation_struct).alias("own"),
    )
    closest_distance = least_change(
        "filter(rivals, r -> r.position < m.position AND r.until > m.position)"
    )
    tightened_struct = f"struct(m, least(m.tolerance, {closest_distance} + {_ROUNDING_TOLERANCE}) AS lowered)"
    tightened = aggregated.selectExpr(
        f"inline(transform(own, m -> {tightened_struct}))"
    ).select("m.*", "lowered")
    return tightened.drop("tolerance").withColumnRenamed("lowered", "tolerance")


def _links_by_stretch(ends: DataFrame, needed: DataFrame, stretch: int) -> DataFrame:
    """Link observations within each chunk, then recurse with double the chunk size.

    ``ends`` holds the observations that still need a parent (``seeks``) or are available as one
    (``offers``). ``needed`` is the subset to match in this round.
    """
    chunks = needed.groupBy("patient_sid", expr(f"position div {stretch}"))
    observation_struct = struct(
        "id", "position", *succession.MATCH_FIELDS, "tolerance", "seeks", "offers"
    )
    aggregated = chunks.agg(
        collect_list(observation_struct).alias("seen"),
        expr("any(seeks) AND any(offers) AS may_link"),
    )
    exploded_links = inline(succession.link_observations(col("seen")))
    links = materialize(aggregated.where("may_link").select(exploded_links))

    can_match_earlier_chunk = f"seeks AND position >= {stretch}"
    pending_patients = ends.where(can_match_earlier_chunk).select("patient_sid")
    if pending_patients.isEmpty():
        return links
    ends = materialize(
        lookup(
            ends, pending_patients.distinct(), "patient_sid", "inner", spread_by="id"
        )
        .join(links.selectExpr("node AS id", "true AS found"), "id", "left")
        .join(links.where("claims").selectExpr("parent AS id", "claims"), "id", "left")
        .withColumn("seeks", expr("seeks AND found IS NULL"))
        .withColumn("offers", expr("offers AND claims IS NULL"))
        .where("seeks OR offers")
        .drop("found", "claims")
    )
    return links.union(
        _links_by_stretch(ends, _select_boundary_candidates(ends, stretch), 2 * stretch)
    )


def _select_boundary_candidates(ends: DataFrame, stretch: int) -> DataFrame:
    """Prune ``ends`` to the few observations that can be linked across a chunk boundary.

    Children come from the later chunk of each pair and parents from the earlier one. Among
    equivalent children, the earliest exhaust the compatible parents, except that each child without
    a lobe may block one match. Equivalent parents are matched latest first, so no more of them are
    needed than there are children.
    """
    paired = ends.withColumn("pair", expr(f"(patient_sid, position div {2 * stretch})"))
    in_later_chunk = f"position div {stretch} % 2 = 1"
    children = paired.where(f"seeks AND {in_later_chunk}").withColumn(
        "offers", lit(False)
    )
    parents = paired.where(f"offers AND NOT {in_later_chunk}").withColumn(
        "seeks", lit(False)
    )

    group_cols = ["pair", *succession.MATCH_FIELDS]
    parent_counts = parents.groupBy(*group_cols).count().groupBy("pair")
    parent_counts = parent_counts.agg(
        collect_list(struct(*succession.MATCH_FIELDS, "count")).alias("stock")
    )
    is_compatible = (
        f"{least_change('array(offered)')} <= tolerance + {_ROUNDING_TOLERANCE}"
    )
    count_expr = f"aggregate(stock, 0L, (n, offered) -> n + IF({is_compatible}, offered.count, 0))"
    compatible_count = expr(
        let("m", f"struct({', '.join(succession.MATCH_FIELDS)})", count_expr)
    )
    joined = lookup(children, parent_counts, "pair", "inner", spread_by="id")
    children = materialize(
        joined.withColumn("fitting", compatible_count).drop("stock")
    ).where("fitting > 0")

    unknown_lobe_count = "sum(IF(lobe IS NULL, count, 0)) OVER (PARTITION BY pair)"
    child_counts = children.groupBy(*group_cols, "tolerance", "fitting").count()
    limits = child_counts.selectExpr(
        "pair", f"least(count, fitting + {unknown_lobe_count}) AS need"
    )
    limits = limits.selectExpr("need", "sum(need) OVER (PARTITION BY pair) AS in_all")
    child_limit, parent_limit = (limit or 0 for limit in limits.groupBy().max().first())
    earliest_children = top_n_per_group(
        children, [*group_cols, "tolerance"], ["position", "id"], child_limit, "_rank"
    )
    latest_parents = top_n_per_group(
        parents, group_cols, [desc("position"), "id"], parent_limit, "_rank"
    )
    return earliest_children.drop("fitting").unionByName(latest_parents)


def compute_growth_since_baseline(exams: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each exam with the baseline of its comparison chain and the nodule size at both.

    A baseline is an exam whose prior is null or missing from the registry. An exam whose chain
    leads into a cycle has no baseline.
    """
    sizes = current_facts(reports, LARGEST_SIZE).select("exam_sid", "size_mm").dropna()
    # A single aggregation both deduplicates the exams and attaches their sizes.
    registered_exams = materialize(
        exams.selectExpr("*", "to_date(exam_at) AS exam_date", "true AS listed")
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy("exam_sid")
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("prior_exam_sid", "exam_date", "size_mm", "listed")
            )
        )
        .where("listed")
    )
    priors = registered_exams.selectExpr(
        "exam_sid AS prior_exam_sid", "exam_sid AS parent"
    )
    linked_exams = lookup(
        registered_exams, priors, "prior_exam_sid", spread_by="exam_sid"
    )
    roots = find_roots(linked_exams.selectExpr("exam_sid AS node", "parent"))
    baselines = registered_exams.selectExpr(
        "exam_sid AS root", "exam_date AS baseline_date", "size_mm AS baseline_size_mm"
    )
    return (
        lookup(roots, baselines, "root", spread_by="node")
        .join(registered_exams, expr("node = exam_sid"))
        .selectExpr(
            "exam_sid",
            "root AS baseline_exam_sid",
            "int(hops) AS hops",
            "datediff(exam_date, baseline_date) AS days_since_baseline",
            "size_mm",
            "baseline_size_mm",
        )
    )
