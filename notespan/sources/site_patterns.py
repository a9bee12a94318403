"""Load site-specific search groups from the pattern table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from notespan.vocabulary import Category, Group, flag_values


@dataclass(frozen=True)
class SiteGroup:
    """A group from the pattern table, with the pattern ID and label of each category."""

    group: Group
    pattern_ids: tuple[int, ...]
    label_names: tuple[str, ...]


def load_site_patterns(table: DataFrame) -> list[SiteGroup]:
    """Load the table's patterns, grouped by ``group_name`` and ordered by ``pattern_id``.

    A group takes its flag values from its first pattern. A ``search_scope`` of ``note`` searches
    the full text; any other value searches each phrase separately.

    Raises:
        ValueError: If any pattern is not a valid regular expression. Lists all invalid patterns.
    """
    members_by_group, errors = {}, []
    for row in sorted(table.collect(), key=lambda row: row.pattern_id):
        name = f"pattern_{row.pattern_id}"
        try:
            category = Category(
                name, row.regex_text, whole_note=row.search_scope == "note"
            )
        except ValueError as error:
            errors.append(f"{row.group_name}/{row.label_name}: {error}")
        else:
            member = category, row.flag_code, row.pattern_id, row.label_name
            members_by_group.setdefault(row.group_name, []).append(member)
    if errors:
        raise ValueError("Invalid site patterns:\n" + "\n".join(errors))

    groups = []
    for name, members in members_by_group.items():
        categories, flag_codes, pattern_ids, labels = zip(*members)
        groups.append(
            SiteGroup(
                Group(name, categories, flag_values(flag_codes[0])), pattern_ids, labels
            )
        )
    return groups
