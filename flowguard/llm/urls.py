"""Column expressions for parsing URLs and host names."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn
    com.mx com.tr edu.au github.io gov.au gov.uk net.au org.au org.uk""".split()
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_IP_ADDRESS = r"\A(\[.*|[0-9.]+)\z"


def url_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def domain_and_suffix(
    host: Column | str, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix. An IP address is its own domain."""
    hostname = F.regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "")
    num_suffix_labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = F.substring_index(hostname, ".", -count).isin(*suffixes)
        num_suffix_labels = F.when(is_known_suffix, count).otherwise(num_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return (
        F.when(is_ip_address, hostname).otherwise(
            get_last_labels(num_suffix_labels + 1)
        ),
        F.when(is_ip_address, "").otherwise(get_last_labels(num_suffix_labels)),
    )
