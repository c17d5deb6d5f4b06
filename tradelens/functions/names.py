"""Importer-name rules: company test, enye repair, title case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal forms that may end a name, also with a dot or a space after each letter.
ENDING_FORMS = ["SA", "SAU", "SRL", "SAS", "SCA"]
# Legal forms that mark a company wherever they stand as a word after a space.
FORM_WORDS = ["SACI", "SAIC", "SACIF", "SAICF", "SACIFIA", "SAICA", "SAICYF", "SRL", "SA", "SAU", "SAS"]
# Parts of a name that mark an entity anywhere.
ENTITY_PARTS = ["SOCIEDAD", "COOPERATIVA", "ASOCIACION", "FUNDACION", "MUTUAL", "LTDA"]
# Foreign legal forms, as words.
FOREIGN_WORDS = ["LLC", "LIMITED", "GMBH"]
# Characters that end a word; letters of every script belong to words.
WORD_BREAK = r"[^\p{L}\p{N}_]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_name(col: Column | str = "importer") -> Column:
    """Name with ASCII spaces trimmed at both ends, upper-cased."""
    return F.upper(F.trim(_c(col)))


def is_company(col: Column | str = "importer") -> Column:
    """True for company names, False for other names, NULL for a NULL name."""
    name = clean_name(col)
    parts, words = F.split(name, " "), F.split(name, WORD_BREAK)

    def spelled_form(count: int) -> Column:
        ending = F.array_join(F.slice(parts, -count, count), " ")
        spelled = ending.rlike(r"^\p{L}\.?( ?\p{L}\.?)*$")
        return (F.size(parts) >= count) & spelled & F.translate(ending, ". ", "").isin(ENDING_FORMS)

    # a form has three letters at most, so it covers three parts at most
    rules = [F.when(F.size(parts) >= n, spelled_form(n)).otherwise(False) for n in (1, 2, 3)]
    rules.append(F.exists(parts, lambda part: F.get(F.split(part, WORD_BREAK), 0).isin(FORM_WORDS)))
    rules += [name.contains(part) for part in ENTITY_PARTS]
    rules.append(F.element_at(F.split(F.regexp_replace(name, r"\.\z", ""), WORD_BREAK), -1) == "INC")
    rules.append(F.exists(words, lambda word: word.isin(FOREIGN_WORDS) | word.startswith("CORP")))
    return reduce(Column.__or__, rules)


def repair_enye(col: Column | str = "importer") -> Column:
    """Put back the 'Ñ' lost as '?' between two letters of any script."""
    return F.regexp_replace(_c(col), r"(?<=\p{L})\?(?=\p{L})", "Ñ")


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the rest.

    Unlike ``initcap``, which only looks at spaces, 'INDET.(AFRICA)' becomes
    'Indet.(Africa)'. Runs on the JVM as a higher-order array expression.
    """
    chars = F.split(_c(col), "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(_c(col).isNotNull(), F.array_join(cased, ""))
