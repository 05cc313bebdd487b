"""Resolve free-text names entered by managers to entity ids, and flag ambiguous matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.metrics import AVG_DURATION, ON_TIME_PCT
from taktline.functions.words import normalize_text, tokenize_words
from taktline.operators.joins import broadcast_if_small, lookup
from taktline.operators.matching import find_nearest_names
from taktline.operators.stacking import union_with_label
from taktline.operators.tally import aggregate_log
from taktline.session import materialize, materialize_all
from taktline.sources.plant import Plant

ENTITY_COLUMNS = {"task": "task_id", "employee": "employee_id", "department": "dept_id"}
ENTITY_KINDS = tuple(ENTITY_COLUMNS)

# Stop words around task or department names, as in "the packing team".
FILLER_WORDS = ("the", "task", "team", "department")

_PHRASE_KEY = ["entity_kind", "phrase"]
_CATALOGS = {
    "employee": ("employee", "employee_id", "concat_ws(' ', first_name, last_name)"),
    "task": ("assembly_task", "task_id", "description"),
    "department": ("department", "dept_id", "description"),
}


def get_entities(plant: Plant, kinds: Sequence[str] = ENTITY_KINDS) -> DataFrame:
    """Return ``(entity_kind, entity_id, name)`` for all entities of the given kinds."""

    def load_catalog(table: str, id_column: str, name_expr: str) -> DataFrame:
        return plant.table(table).selectExpr(
            f"{id_column} AS entity_id", f"{name_expr} AS name"
        )

    return union_with_label(
        "entity_kind", {kind: load_catalog(*_CATALOGS[kind]) for kind in kinds}
    )


def with_entity_names(df: DataFrame, plant: Plant) -> DataFrame:
    """Add ``task_name``, ``employee_name`` and ``department_name`` by looking up the three nullable id columns."""
    for kind, column in ENTITY_COLUMNS.items():
        names = get_entities(plant, [kind]).selectExpr(
            f"entity_id AS {column}", f"name AS {kind}_name"
        )
        df = lookup(df, names, [column], "left")
    return df


def _exact_matches(entities: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Build an exact-match lookup of known entities, keyed by ``(entity_kind, text)``, preferring ids over aliases."""
    lookups = {
        "id": entities.selectExpr(
            "entity_kind", f"{normalize_text('entity_id')} AS text", "entity_id"
        )
    }
    if aliases is not None:
        valid_aliases = entities.join(
            broadcast_if_small(aliases), ["entity_kind", "entity_id"]
        )
        lookups["alias"] = valid_aliases.selectExpr(
            "entity_kind", f"{normalize_text('alias_text')} AS text", "entity_id"
        ).distinct()

    def build_match_sql(match_type: str) -> str:
        matched_id = f"if(matched_by = '{match_type}', entity_id, NULL)"
        candidate_fields = (
            f"count({matched_id}) AS candidates, min({matched_id}) AS entity_id"
        )
        return (
            f"struct('{match_type}' AS matched_by, 0 AS distance, {candidate_fields})"
        )

    best_match = F.expr(
        f"if(bool_or(matched_by = 'id'), {build_match_sql('id')}, {build_match_sql('alias')}) AS exact"
    )
    return (
        union_with_label("matched_by", lookups)
        .groupBy("entity_kind", "text")
        .agg(best_match)
    )


def resolve_phrases(
    phrases: DataFrame,
    plant: Plant,
    kinds: Sequence[str] = ENTITY_KINDS,
    by_alias: bool = True,
    by_words: bool = True,
) -> DataFrame:
    """Resolve each distinct ``(entity_kind, phrase)`` by id, then alias, then fuzzy match, dropping unmatched phrases.

    ``candidates`` counts the entities tied for the best match, and ``entity_id`` is set only if there is exactly one.
    """
    entities = get_entities(plant, kinds)
    distinct_phrases = (
        phrases.where(F.col("entity_kind").isin(*kinds))
        .select(*_PHRASE_KEY)
        .dropna()
        .distinct()
    )
    phrase_matches = distinct_phrases.withColumn(
        "text", F.expr(normalize_text("phrase"))
    ).join(
        _exact_matches(entities, plant.aliases if by_alias else None),
        ["entity_kind", "text"],
        "left",
    )
    best_match = F.col("exact")
    if by_words:
        query_tokens = f"sort_array(filter({tokenize_words('phrase')}, w -> entity_kind = 'employee' OR w NOT IN {FILLER_WORDS}))"
        names = entities.selectExpr(
            "entity_kind",
            "entity_id",
            f"sort_array(array_distinct({tokenize_words('name')})) AS words",
        )
        phrase_matches, names = materialize_all(
            phrase_matches.withColumn("asked", F.expr(query_tokens)), names
        )
        nearest = find_nearest_names(
            phrase_matches.where("exact IS NULL")
            .select("entity_kind", "asked")
            .distinct(),
            names,
        )
        fuzzy_match = (
            "struct('words' AS matched_by, distance, candidates, entity_id) AS similar"
        )
        phrase_matches = phrase_matches.join(
            nearest.selectExpr("entity_kind", "asked", fuzzy_match),
            ["entity_kind", "asked"],
            "left",
        )
        best_match = F.coalesce("exact", "similar")
    matches = (
        phrase_matches.select(*_PHRASE_KEY, best_match.alias("best"))
        .where("best IS NOT NULL")
        .select(*_PHRASE_KEY, "best.*")
    )
    return matches.withColumn(
        "entity_id", F.expr("if(candidates = 1, entity_id, NULL)")
    )


def resolve_mentions(
    mentions: DataFrame,
    plant: Plant,
    kinds: Sequence[str] = ENTITY_KINDS,
    by_alias: bool = True,
    by_words: bool = True,
) -> DataFrame:
    """Return every mention with its match, if any. Phrases are deduplicated, so each is resolved only once."""
    matches = materialize(resolve_phrases(mentions, plant, kinds, by_alias, by_words))
    resolved = lookup(mentions, matches, _PHRASE_KEY, "left").fillna(0, "candidates")
    return resolved.withColumn("ambiguous", F.expr("candidates > 1"))


def resolve_aliases(mentions: DataFrame, plant: Plant) -> DataFrame:
    """Resolve mentions by id or alias only, without fuzzy matching."""
    resolved = resolve_mentions(mentions, plant, by_words=False)
    return resolved.select(
        "mention_id", "entity_id", "matched_by", "candidates", "ambiguous"
    )


def resolve_employees(mentions: DataFrame, plant: Plant) -> DataFrame:
    """Resolve employee mentions by badge number or by a partial, reordered or misspelled name."""
    resolved = resolve_mentions(
        mentions.where("entity_kind = 'employee'"), plant, ["employee"], by_alias=False
    )
    return resolved.selectExpr(
        "mention_id", "entity_id AS employee_id", "distance", "candidates", "ambiguous"
    )


def resolve_tasks_and_departments(mentions: DataFrame, plant: Plant) -> DataFrame:
    """Resolve task and department mentions by id, alias or a fuzzy match on their description."""
    kinds = ["task", "department"]
    resolved = resolve_mentions(
        mentions.where(F.col("entity_kind").isin(kinds)), plant, kinds
    )
    return resolved.select(
        "mention_id",
        "entity_kind",
        "entity_id",
        "matched_by",
        "distance",
        "candidates",
        "ambiguous",
    )


def named_employee_performance(mentions: DataFrame, plant: Plant) -> DataFrame:
    """Return performance metrics for each mention that resolves to exactly one employee."""
    unique_matches = resolve_phrases(
        mentions, plant, ["employee"], by_alias=False
    ).where("candidates = 1")
    metrics = (
        unique_matches.withColumnRenamed("entity_id", "employee_id")
        .join(aggregate_log(plant.log, "employee_id"), "employee_id", "left")
        .select(
            *_PHRASE_KEY,
            "employee_id",
            F.expr("coalesce(tasks_logged, 0) AS tasks_logged"),
            ON_TIME_PCT.rounded.alias("on_time_pct"),
            AVG_DURATION.rounded.alias("avg_duration"),
        )
    )
    return lookup(mentions, materialize(metrics), _PHRASE_KEY).drop(*_PHRASE_KEY)
