"""Vote tallies: map each ballot option to (department, party, votes) and sum.

The mapping works on JSON values (variants), so a numeric party code ``0``
(blank or null votes) is told apart from the party ``"0"``:

* department: the name with Unicode white space trimmed; null or absent gives
  ``DESCONOCIDO``;
* party: the party member unless it is absent, null, false, a numeric zero,
  ``""``, ``[]`` or ``{}``; then the trimmed description, absent or null giving
  ``VOTOS BLANCOS/NULOS``.  A kept party is its text, untrimmed;
* votes: integers as they are, fractions truncated toward zero, ``true`` 1,
  strings of an optional sign and digits as that integer, anything else 0.

Sums run as partial aggregation before the shuffle, so a department holding a
large share of the votes costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_variant
from escrutinio.functions.numbering import number_rows
from escrutinio.functions.text import is_integer_text, strip_ws, split_first

UNKNOWN_DEPARTMENT = "DESCONOCIDO"
BLANK_OR_NULL = "VOTOS BLANCOS/NULOS"
# JSON text of a value that names no party; text keeps its quotes, so "0" is a party.
_NO_PARTY = r'^(?:null|false|""|\[\]|\{\}|-?0+(?:\.0*)?(?:[eE][+-]?[0-9]+)?)$'


def department_name(name: Column) -> Column:
    return F.coalesce(strip_ws(name), F.lit(UNKNOWN_DEPARTMENT))


def is_falsy(value: Column) -> Column:
    """True for a variant that names no party: absent, null, false, zero or empty."""
    return F.coalesce(F.to_json(value).rlike(_NO_PARTY), F.lit(True))


def party_name(party: Column, description: Column) -> Column:
    """``party`` and ``description`` are variants (SQL NULL when absent)."""
    text = F.try_variant_get(party, "$", "string")
    fallback = F.coalesce(strip_ws(F.try_variant_get(description, "$", "string")), F.lit(BLANK_OR_NULL))
    return F.when(is_falsy(party), fallback).otherwise(F.coalesce(text, F.to_json(party)))


def vote_count(votes: Column) -> Column:
    """``votes`` is a variant; see the module rules."""
    text = strip_ws(F.try_variant_get(votes, "$", "string"))
    from_string = F.when(is_integer_text(text), text.try_cast("bigint"))
    value = F.when(F.schema_of_variant(votes) == "STRING", from_string).otherwise(F.try_variant_get(votes, "$", "bigint"))
    return F.coalesce(value, F.lit(0)).cast("bigint")


def map_vote(department: Column, party: Column, description: Column, votes: Column) -> list[Column]:
    return [
        department_name(department).alias("nombre_departamento"),
        party_name(party, description).alias("partido"),
        vote_count(votes).alias("votos"),
    ]


def sum_votes(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("votos").cast("bigint").alias("votos"))


def names_party(option: Column) -> Column:
    """True when a ballot option stands for a party, not for blank or null votes."""
    return ~is_falsy(F.try_variant_get(option, "$.nagrupacionPolitica", "variant"))


def party_of(option: Column) -> Column:
    return party_name(
        F.try_variant_get(option, "$.nagrupacionPolitica", "variant"),
        F.try_variant_get(option, "$.descripcion", "variant"),
    )


def votes_of(option: Column) -> Column:
    return vote_count(F.try_variant_get(option, "$.nvotos", "variant"))


def option_votes(options: DataFrame) -> DataFrame:
    """Sheet, party and votes of every ballot option: all that a tally moves between tasks."""
    opt = F.col("option")
    return options.select("request_id", party_of(opt).alias("partido"), votes_of(opt).alias("votos"))


def vote_tally_from_options(options: DataFrame, listings: DataFrame) -> DataFrame:
    """Tally by department name and party from ballot options and the sheets' listings."""
    places = listings.select(
        F.col("id_acta").alias("request_id"), department_name(F.col("nombre_departamento")).alias("nombre_departamento")
    )
    return sum_votes(option_votes(options).join(places, "request_id"), ["nombre_departamento", "partido"])


def vote_tally_by_district_from_options(options: DataFrame, listings: DataFrame) -> DataFrame:
    """Tally by listing district and party, carrying the department name."""
    places = listings.select(
        F.col("id_acta").alias("request_id"),
        "ubigeo_distrito",
        department_name(F.col("nombre_departamento")).alias("nombre_departamento"),
    )
    return (
        option_votes(options)
        .join(places, "request_id")
        .groupBy("ubigeo_distrito", "partido")
        .agg(F.first("nombre_departamento").alias("nombre_departamento"), F.sum("votos").cast("bigint").alias("votos"))
        .select("ubigeo_distrito", "nombre_departamento", "partido", "votos")
    )


def normalize_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Map canonical JSON object records (snake-case vote lines) to the tally triple.

    Rows whose record is not a JSON object are dropped.  Other columns are kept.
    """
    rec = F.col(record_col)
    value = as_variant(rec)
    is_obj = F.coalesce(rec.startswith("{"), F.lit(False))
    kept = records.filter(is_obj).withColumn("__v", value)
    v = F.col("__v")
    return kept.select(
        *[c for c in records.columns if c != record_col],
        *map_vote(
            F.try_variant_get(v, "$.nombre_departamento", "string"),
            F.try_variant_get(v, "$.nagrupacion_politica", "variant"),
            F.try_variant_get(v, "$.descripcion", "variant"),
            F.try_variant_get(v, "$.nvotos", "variant"),
        ),
    )


def merge_tally_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sum ``DEPARTMENT|PARTY<TAB>votes`` text lines by their split key.

    Lines are trimmed; blank lines, lines without a tab, values that are not an
    optional sign and digits, and keys without ``|`` are skipped.  The key splits
    at its first ``|``.
    """
    line = strip_ws(F.col(line_col))
    key, value = split_first(line, "\t")
    value = strip_ws(value)
    dept, party = split_first(key, "|")
    parsed = lines.select(
        dept.alias("nombre_departamento"),
        party.alias("partido"),
        F.when(is_integer_text(value), value.try_cast("bigint")).alias("votos"),
    )
    kept = parsed.filter(F.col("votos").isNotNull() & F.col("nombre_departamento").isNotNull())
    return sum_votes(kept, ["nombre_departamento", "partido"])


def tally_pair_lines(normalized: DataFrame) -> DataFrame:
    """The key/value text line of each normalized vote row."""
    return normalized.select(
        F.concat(
            F.col("nombre_departamento"), F.lit("|"), F.col("partido"), F.lit("\t"), F.col("votos").cast("string")
        ).alias("line")
    )


def sorted_tally(tally: DataFrame) -> DataFrame:
    """The tally numbered in department, then party order (code-point order)."""
    numbered = number_rows(tally, ["nombre_departamento", "partido"], "posicion")
    return numbered.select("posicion", "nombre_departamento", "partido", "votos")


def tally_reconciliation(from_responses: DataFrame, from_files: DataFrame) -> DataFrame:
    """Both tallies side by side with ``diferencia = votos_archivos - votos_respuestas``."""
    a = from_responses.withColumnRenamed("votos", "votos_respuestas")
    b = from_files.withColumnRenamed("votos", "votos_archivos")
    joined = a.join(b, ["nombre_departamento", "partido"], "full_outer")
    vr = F.coalesce(F.col("votos_respuestas"), F.lit(0)).cast("bigint")
    va = F.coalesce(F.col("votos_archivos"), F.lit(0)).cast("bigint")
    return joined.select(
        "nombre_departamento",
        "partido",
        vr.alias("votos_respuestas"),
        va.alias("votos_archivos"),
        (va - vr).alias("diferencia"),
    )


def party_share(tally: DataFrame) -> DataFrame:
    """Each party's share of its department's votes (``share`` in 0..1; null
    when the department has no votes).  The window is per department over the
    tally, which has one row per department and party."""
    by_department = Window.partitionBy("nombre_departamento")
    total = F.sum("votos").over(by_department)
    return tally.select(
        "nombre_departamento",
        "partido",
        "votos",
        total.cast("bigint").alias("votos_departamento"),
        F.when(total > 0, F.col("votos") / total).alias("share"),
    )
