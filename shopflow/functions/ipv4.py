"""Dotted IPv4 text to its unsigned 32-bit value."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})"
# Four decimal parts 0-255, nothing else: no spaces, signs, or extra parts.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(ip: Column) -> Column:
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid literal, else null."""
    parts = F.split(ip, r"\.")
    value = (F.try_element_at(parts, F.lit(1)).cast("long") * 16777216
             + F.try_element_at(parts, F.lit(2)).cast("long") * 65536
             + F.try_element_at(parts, F.lit(3)).cast("long") * 256
             + F.try_element_at(parts, F.lit(4)).cast("long"))
    return F.when(is_ipv4(ip), value)
