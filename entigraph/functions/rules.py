"""Lookup rules as column expressions.

The rule table is a small configuration table (tens of rows per lookup group).  A
group's rules are read once on the driver and compiled into one ``CASE`` expression,
so matching is a projection inside whole-stage codegen: no join and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    kind: str
    pattern: str
    lowercase: bool
    values: tuple[str, ...]
    prop: str | None
    priority: int
    attributes: tuple[tuple[str, str], ...]


def load_rules(rules: DataFrame, lookup: str) -> list[Rule]:
    """Rules of one lookup group, in winning order: highest priority, then smallest rule_id."""
    rows = rules.where(F.col("lookup") == F.lit(lookup)).collect()
    out = [
        Rule(
            int(r["rule_id"]),
            r["kind"],
            r["pattern"] if r["pattern"] is not None else "",
            bool(r["lowercase"]),
            tuple(r["values"] or ()),
            r["prop"],
            int(r["priority"] or 0),
            tuple((a["key"], a["value"]) for a in (r["attributes"] or ())),
        )
        for r in rows
    ]
    return sorted(out, key=lambda r: (-r.priority, r.rule_id))


def rule_matches(rule: Rule, value: Column) -> Column:
    """Whether a (trimmed) value matches a rule."""
    v = F.lower(value) if rule.lowercase else value
    pat = rule.pattern.lower() if rule.lowercase else rule.pattern
    if rule.kind == "match":
        return v == F.lit(pat)
    if rule.kind == "contains":
        return F.instr(v, pat) > 0 if pat else F.lit(True) & value.isNotNull()
    if rule.kind == "regex":
        return F.regexp_like(v, F.lit(pat))
    return F.lit(False)


def winning_rule(rules: list[Rule], value: Column) -> Column:
    """rule_id of the first rule (in winning order) that matches, or null."""
    out = None
    for r in rules:
        cond = rule_matches(r, value)
        out = F.when(cond, F.lit(r.rule_id).cast("bigint")) if out is None else out.when(cond, F.lit(r.rule_id).cast("bigint"))
    return out if out is not None else F.lit(None).cast("bigint")


def rule_values(rules: list[Rule], rule_id: Column) -> Column:
    """The replacement values of the rule with this id (array<string>)."""
    out = None
    for r in rules:
        vals = F.array(*[F.lit(v) for v in r.values]).cast("array<string>")
        out = F.when(rule_id == F.lit(r.rule_id), vals) if out is None else out.when(rule_id == F.lit(r.rule_id), vals)
    return out if out is not None else F.lit(None).cast("array<string>")


def apply(rules: list[Rule], value: Column) -> tuple[Column, Column]:
    """(rule_id, result values) for a trimmed value: the winner's values or the value itself."""
    rid = winning_rule(rules, value)
    vals = F.when(rid.isNull(), F.array(value)).otherwise(rule_values(rules, rid))
    return rid, vals
