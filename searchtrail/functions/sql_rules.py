"""Text and SKU rules as SQL UDFs for templates, sharing constants with the Python versions."""

from searchtrail.functions.purchases import VARIANT_HYPHENS, VARIANT_PATTERN
from searchtrail.functions.text import ACCENTED_CHARS, UNACCENTED_CHARS, SEPARATORS


def _fold_accents_sql(sql_expr: str) -> str:
    return f"translate({sql_expr}, '{ACCENTED_CHARS}', '{UNACCENTED_CHARS}')"


_DEFINITIONS = {
    "fold_accents": f"(text STRING) RETURN {_fold_accents_sql('text')}",
    "slug": f"""(phrase STRING) RETURN btrim(regexp_replace(
        regexp_replace(replace({_fold_accents_sql("lower(phrase)")}, '&', '-e-'),
                       r'[^a-z0-9_{SEPARATORS}]+', ''),
        r'[{SEPARATORS}]+', '-'), '-')""",
    "is_results_page": f"""(phrase STRING, path STRING) RETURN forall(split(phrase, ' '),
        word -> contains(path, word) OR contains(lower(path), {_fold_accents_sql("lower(word)")}))""",
    "parent_sku": f"""(sku STRING) RETURN if(regexp_count(sku, '-') IN {VARIANT_HYPHENS},
        get(regexp_extract_all(sku, r'{VARIANT_PATTERN}', 1), 0), sku)""",
}

# Maps each function name to its CREATE FUNCTION statement.
RULE_FUNCTIONS = {
    name: f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}"
    for name, definition in _DEFINITIONS.items()
}
