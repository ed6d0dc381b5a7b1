"""The schema lattice as data, and column expressions over it.

Entity types form a small multiple-inheritance lattice.  An entity whose statements
carry several schemata takes the most general schema that descends from all of them;
when none does, the entity has a schema conflict.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parents of each schema in the lattice.  Any schema not listed here is a direct
# child of Thing.
PARENTS: dict[str, tuple[str, ...]] = {
    "Thing": (),
    "LegalEntity": ("Thing",),
    "Person": ("LegalEntity",),
    "Organization": ("LegalEntity",),
    "Company": ("Organization", "Asset"),
    "Asset": ("Thing",),
    "Vessel": ("Asset",),
}

# Other schemata in use; each is a direct child of Thing.
LEAF_SCHEMATA = (
    "Address",
    "CryptoWallet",
    "Directorship",
    "Family",
    "Occupancy",
    "Ownership",
    "Passport",
    "Position",
    "Sanction",
    "Security",
    "UnknownLink",
)

# Relationship schemata and the properties that hold their two ends.
EDGE_ENDS: dict[str, tuple[str, str]] = {
    "Ownership": ("owner", "asset"),
    "Directorship": ("director", "organization"),
    "Family": ("person", "relative"),
    "UnknownLink": ("subject", "object"),
    "Occupancy": ("holder", "post"),
}

# Schemata that take part in duplicate matching.
MATCHABLE = ("Person", "Company", "Organization", "LegalEntity", "Vessel")

# Records attached to a thing rather than things themselves; statistics do not count them.
NOT_THINGS = (
    "Sanction",
    "Passport",
    "Occupancy",
    "Ownership",
    "Directorship",
    "Family",
    "UnknownLink",
    "Address",
    "Position",
)


def all_schemata() -> list[str]:
    return list(PARENTS) + [s for s in LEAF_SCHEMATA if s not in PARENTS]


def parents(schema: str) -> tuple[str, ...]:
    if schema in PARENTS:
        return PARENTS[schema]
    return ("Thing",)


@lru_cache(maxsize=None)
def ancestors(schema: str) -> frozenset[str]:
    """The schema itself and everything it inherits from."""
    out = {schema}
    for p in parents(schema):
        out |= ancestors(p)
    return frozenset(out)


def descendants(schema: str) -> list[str]:
    """The schema itself and every known schema that inherits from it."""
    return sorted(s for s in all_schemata() if schema in ancestors(s))


def depth(schema: str) -> int:
    ps = parents(schema)
    return 0 if not ps else 1 + max(depth(p) for p in ps)


def compatible_pairs() -> list[str]:
    """'a|b' for every ordered pair of known schemata with a common descendant."""
    known = all_schemata()
    out = set()
    for c in known:
        anc = ancestors(c)
        for a in anc:
            for b in anc:
                out.add(f"{a}|{b}")
    return sorted(out)


def _bit(schema: str) -> int:
    return 1 << all_schemata().index(schema)


def descendant_mask(schema: str) -> int:
    """Bitmask of the schema and all its known descendants."""
    out = 0
    for s in descendants(schema):
        out |= _bit(s)
    return out


def mask_to_schema() -> dict[int, str]:
    """Each non-empty intersection of descendant sets, mapped to its most general member."""
    known = all_schemata()
    masks = {descendant_mask(s) for s in known}
    frontier = set(masks)
    while frontier:
        new = {a & b for a in masks for b in frontier} - masks - {0}
        masks |= new
        frontier = new
    out = {}
    for m in masks:
        members = [s for s in known if m & _bit(s)]
        out[m] = min(members, key=lambda s: (depth(s), s))
    return out


def common_schema(schemata: Column) -> Column:
    """Most general schema descending from every schema of the array, or null on a conflict.

    Each known schema has a bitmask of its descendants; the masks of an entity's
    schemata are AND-ed and the result names the most general common descendant.
    A schema outside the lattice only combines with Thing.
    """
    known = all_schemata()
    full = 0
    for s in known:
        full |= _bit(s)
    masks = F.create_map(*[x for s in known for x in (F.lit(s), F.lit(descendant_mask(s)).cast("long"))])
    names = F.create_map(*[x for m, s in sorted(mask_to_schema().items()) for x in (F.lit(m).cast("long"), F.lit(s))])
    combined = F.aggregate(
        schemata, F.lit(full).cast("long"), lambda acc, s: acc.bitwiseAND(F.coalesce(masks[s], F.lit(0).cast("long")))
    )
    unknown = F.filter(schemata, lambda s: masks[s].isNull())
    rest = F.array_distinct(F.filter(schemata, lambda s: s != F.lit("Thing")))
    only_unknown = (F.size(rest) == 1) & (F.size(unknown) > 0)
    return F.when(F.size(unknown) > 0, F.when(only_unknown, F.get(rest, 0))).otherwise(names[combined])


def compatible(a: Column, b: Column) -> Column:
    """True when two schemata have a common descendant (so a pair of entities may match)."""
    pairs = compatible_pairs()
    key = F.concat_ws("|", a, b)
    return key.isin(pairs) | (a == b) | (a == F.lit("Thing")) | (b == F.lit("Thing"))


def is_a(schema: Column, base: str) -> Column:
    """True when the schema is ``base`` or inherits from it."""
    return schema.isin(descendants(base))
