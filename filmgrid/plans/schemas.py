"""Declared schemas of the canonical tables and lookups (lineage not listed)."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def _s(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, I, L, B = StringType(), IntegerType(), LongType(), BooleanType()

CANONICAL_SCHEMAS: dict[str, StructType] = {
    "title_type": _s(("title_type_id", S), ("title_type_name", S)),
    "genre": _s(("genre_id", S), ("genre_name", S)),
    "role": _s(("role_id", S), ("role_name", S)),
    "person": _s(("person_id", S), ("name", S), ("birth_year", I), ("death_year", I)),
    "title_episode": _s(("episode_title_id", S), ("series_title_id", S), ("season_number", I),
                        ("episode_number", I)),
    "title_context": _s(("title_context_id", S), ("title_context_name", S), ("title_context_category", S)),
    "title": _s(("title_id", S), ("title_type_id", S), ("primary_title", S), ("original_title", S),
                ("is_adult", B), ("release_year", I), ("duration_minutes", I),
                ("average_rating", DecimalType(18, 2)), ("number_of_votes", I)),
    "title_genre": _s(("title_id", S), ("genre_id", S)),
    "role_person": _s(("person_id", S), ("role_id", S)),
    "title_person_role": _s(("title_id", S), ("person_id", S), ("role_id", S), ("job", S),
                            ("number_of_roles", L), ("characters", MapType(S, S, True))),
    "title_localized": _s(("title_id", S), ("title", S), ("ordering", I), ("region_id", L), ("language_id", L),
                          ("title_context_id", S), ("is_original_title", B)),
}

# Dependency order of the canonical build: lookups first, then the tables that use them.
BUILD_ORDER = [
    "title_type", "genre", "role", "person", "title_episode", "title_context",
    "title", "title_genre", "role_person", "title_person_role", "title_localized",
]

LOOKUP_SCHEMAS: dict[str, StructType] = {
    "regions": _s(("region_id", L), ("region_code", S), ("iso_standard", S), ("region_name", S), ("notes", S)),
    "languages": _s(("language_id", L), ("language_code", S), ("iso_standard", S), ("language_name", S),
                    ("notes", S)),
    "title_variant_pattern_map": _s(("pattern", S), ("variant_category", S), ("priority", I)),
}
