"""Conversions between dotted-decimal IPv4 addresses and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekit.functions.text import split_fields

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
_SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def ip_to_long(ip: Column) -> Column:
    """Convert an IPv4 address (four octets from 0 to 255) to a long, or null if it is invalid."""
    halves = (F.substring_index(ip, ".", count) for count in (2, -2))
    octets = (F.substring_index(half, ".", end) for half in halves for end in (1, -1))
    ip_number = sum(
        F.shiftleft(octet.cast("bigint"), shift)
        for octet, shift in zip(octets, _OCTET_SHIFTS)
    )
    return F.when(ip.rlike(_IPV4_PATTERN), ip_number)


def ip_to_long_unchecked(ip: Column) -> Column:
    """Pack dot-separated integers into a long, shifting left by eight bits for each part.

    Neither the number of parts nor their range is validated, so ``1.300`` gives 300. The result
    is null only if a part is not a 64-bit integer. Use :func:`ip_to_long` to validate.
    """

    def append_part(acc: Column, part: Column) -> Column:
        value = F.when(part.rlike(_SIGNED_INTEGER_PATTERN), part.try_cast("bigint"))
        return F.shiftleft(acc, 8).bitwiseOR(value)

    return F.aggregate(split_fields(ip, "."), F.lit(0).cast("bigint"), append_part)


def long_to_ip(ip_number: Column) -> Column:
    """Format a long as a dotted-decimal IPv4 address, without leading zeros."""
    octets = [F.shiftright(ip_number, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS]
    return F.when(ip_number.isNotNull(), F.concat_ws(".", *octets))
