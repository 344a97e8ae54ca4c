"""Fixed vocabularies: the source taxonomy, month labels and feed label maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

RENEWABLE_TYPE = "Renovável"
OTHER = "Outro"

# Source taxonomy: source -> (source type, source group).
SOURCE_TAXONOMY: dict[str, tuple[str, str]] = {
    "Hidráulica": ("Renovável", "Hídrica"),
    "Eólica": ("Renovável", "Novas renováveis"),
    "Solar": ("Renovável", "Novas renováveis"),
    "Biomassa": ("Renovável", "Biomassa"),
    "Nuclear": ("Baixo carbono", "Nuclear"),
    "Termelétrica": ("Não renovável", "Fóssil"),
}

HYDRO = "Hidráulica"
WIND = "Eólica"
SOLAR = "Solar"
THERMAL = "Termelétrica"
NEW_RENEWABLES_GROUP = "Novas renováveis"

# Month labels shown by the dashboard, January to December.
MONTH_LABELS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Buckets of the hydro-versus-new-renewables report.
HYDRO_BUCKET = "Hídrica tradicional"
NEW_RENEWABLES_BUCKET = "Novas renováveis"
OTHER_BUCKET = "Outras"

# Generation feed plant types, after trimming, upper-casing and removing accents.
FEED_SOURCE_LABELS = {
    "HIDRAULICA": "Hidráulica",
    "EOLICA": "Eólica",
    "SOLAR": "Solar",
    "TERMICA": "Termelétrica",
    "NUCLEAR": "Nuclear",
    "BIOMASSA": "Biomassa",
}

# Subsystem codes and upper-case subsystem names, both mapped to the canonical name.
SUBSYSTEM_CODES = {"SE": "Sudeste/Centro-Oeste", "S": "Sul", "NE": "Nordeste", "N": "Norte"}
SUBSYSTEM_NAMES = {
    "SUDESTE/CENTRO-OESTE": "Sudeste/Centro-Oeste",
    "SUL": "Sul",
    "NORDESTE": "Nordeste",
    "NORTE": "Norte",
}

# Register origin labels that differ from the source names of the fact table.
REGISTER_ORIGIN_TO_SOURCE = {"Hídrica": "Hidráulica", "Fóssil": "Termelétrica"}

_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUC"


def lookup(c: Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Exact-match lookup in a literal map; ``default`` when nothing matches.

    The key expression is evaluated once per row, unlike a CASE chain that
    repeats it in every branch.
    """
    table = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    found = F.try_element_at(table, c)
    return F.coalesce(found, default) if default is not None else found


def fold_label(c: Column) -> Column:
    """Trim, upper-case and strip accents so label variants compare equal."""
    return F.translate(F.upper(F.trim(c)), _ACCENTED, _PLAIN)


def folded_lookup(c: Column, mapping: Mapping[str, str]) -> Column:
    """The entry of a label or of its folded form. Keys are folded labels, so most labels are found as they are and never folded."""
    return F.coalesce(lookup(c, mapping), lookup(fold_label(c), mapping))


def month_label(month: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), month)
