"""Scalar column expressions used by the operators."""

from registry_geo.functions.columns import (
    address_text,
    cnpj_root,
    compose_cnpj,
    decimal_of,
    digits_only,
    first_hit,
    geocodable_state,
    has_check_digits,
    house_number,
    integer_text_of,
    is_active,
    non_blank,
    normalize_cep,
    output_label,
    parse_decimal,
    parse_integer,
    southern_western,
    state_key,
    strip,
    zero_pad,
)

__all__ = [
    "address_text", "cnpj_root", "compose_cnpj", "decimal_of", "digits_only",
    "first_hit", "geocodable_state", "has_check_digits", "house_number", "integer_text_of", "is_active", "non_blank",
    "normalize_cep", "output_label", "parse_decimal", "parse_integer",
    "southern_western", "state_key", "strip", "zero_pad",
]
