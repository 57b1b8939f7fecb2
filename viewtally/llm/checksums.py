"""Validators for account and identity numbers. Separators within a number are ignored."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the digit count is between ``min_digits`` and ``max_digits``, inclusive."""
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum, which doubles every second digit from the right."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    return _digit_sum(F.reverse(_extract_digits(value)), luhn_term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end, it must be 1 modulo 97."""
    rearranged = F.regexp_replace(F.translate(value, " -", ""), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.length(rearranged).between(15, 34) & (remainder == 1)


def passes_routing_check(value: Column) -> Column:
    """Validate a US (ABA) routing number checksum, using the repeating weights 3, 7, 1."""
    return (
        _digit_sum(
            _extract_digits(value), lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]
        )
        % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    """Check for an IPv4 address: four dot-separated octets, each at most 255."""
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def is_ipv6_address(value: Column) -> Column:
    """Check that an IPv6 candidate has eight colon-separated groups, or fewer with one ``::``."""
    n_groups = F.size(F.split(value, "::?"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & (n_groups < 8)
    )


def is_social_security_number(value: Column) -> Column:
    """Validate a US SSN, rejecting area, group and serial numbers that are never issued."""
    return _extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)....$")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(F.ascii(digit) - ord("0"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
