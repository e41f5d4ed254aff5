"""Typed symbols to stored and provider forms."""

from barlake.functions.symbols import normalize_symbol_text


def test_parameter_symbol():
    assert normalize_symbol_text(" qbrx11.sa") == "QBRX11"
    assert normalize_symbol_text(" itsa4 ") == "ITSA4"
