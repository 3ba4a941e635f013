"""Feed URL parsing, identity keys and fetchability.

The parser follows the rules of a strict generic URL parser (as Go's
``net/url`` applies them): control characters, bad percent escapes,
illegal host characters and non-numeric ports make a URL unparseable; a
leading ``scheme:`` is optional; ``//authority`` is split into user info and
host; query and fragment are cut off.

One regular expression splits the URL; the pieces are then checked with
small regexes.  The whole parse is bound once per row (:func:`let`), so a
filter on its result never repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions.binding import let

_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_CONTROL = r"[\x00-\x1F\x7F]"
# Characters allowed in a host besides percent escapes and non-ASCII.
_HOST_OK = r"^(?:[A-Za-z0-9!$&'()*+,;=:\[\]<>\"._~\-]|%[0-9A-Fa-f]{2}|[^\x00-\x7F])*\z"
# In a host, only escapes of non-ASCII bytes and of `%` itself are allowed.
_HOST_ASCII_ESCAPE = r"%(?!25)[0-7][0-9A-Fa-f]"
_USERINFO_OK = r"^(?:[A-Za-z0-9\-._~!$&'()*+,;=:]|%[0-9A-Fa-f]{2}|[^\x00-\x7F])*\z"
# Loopback host names: 127.0.0.0/8 and ::1 (with its long and IPv4-mapped forms).
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_LOOPBACK = (
    rf"^(?:127(?:\.{_OCTET}){{3}}|(?:0{{0,4}}:){{2,7}}0{{0,3}}1"
    rf"|(?:0{{0,4}}:){{2,5}}ffff:127(?:\.{_OCTET}){{3}})\z"
)
# A feed URL, as written with query and fragment, names a twtxt file.
FEED_FILE_PATTERN = r"/twtxt\.txt\z|/twtxt\z|\.txt\z"

# Generic URL shape: [scheme:][//authority][path][?query][#fragment].
_URL = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?\z"
# Authority: [userinfo@]host, user info up to the last `@`.
_AUTHORITY = r"(?s)^//(?:(.*)@)?([^@]*)\z"

_BIG = 1 << 30


def _decode(text: Column) -> Column:
    """Percent-decode, keeping `+` as a plus sign."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _port_ok(host: Column) -> Column:
    """Bracketed IPv6 literal with an optional port, or digits after the last colon."""
    return F.when(host.startswith("["), host.rlike(r"^\[.*\](?::[0-9]*)?\z")).otherwise(
        ~F.regexp_extract(host, r":([^:]*)\z", 1).rlike(r"[^0-9]")
    )


def _parts(url: Column) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(url, _URL, i)

    scheme, authority, rest, fragment = g(1), g(2), g(3), g(5)
    opaque = (scheme != "") & (authority == "") & ~rest.startswith("/") & (rest != "")
    user = F.regexp_extract(authority, _AUTHORITY, 1)
    host_raw = F.regexp_extract(authority, _AUTHORITY, 2)
    host_ok = (
        host_raw.rlike(_HOST_OK) & ~host_raw.rlike(_HOST_ASCII_ESCAPE) & _port_ok(host_raw)
        & user.rlike(_USERINFO_OK)
    )
    first_segment = F.substring_index(rest, "/", 1)
    seg_colon = (scheme == "") & (authority == "") & (F.instr(first_segment, ":") > 0)
    path_raw = F.when(opaque, F.lit("")).otherwise(rest)
    host = _decode(host_raw)
    path = _decode(path_raw)
    ok = F.coalesce(
        url.rlike(_URL) & ~url.rlike(_CONTROL) & ~seg_colon & host_ok
        & ~path_raw.rlike(_BAD_ESCAPE) & ~fragment.rlike(_BAD_ESCAPE)
        & host.isNotNull() & path.isNotNull(),
        F.lit(False),
    )
    return F.struct(
        ok.alias("ok"),
        F.lower(scheme).alias("scheme"),
        F.when(ok, host).alias("host"),
        F.when(ok, path).alias("path"),
    )


def url_parts(col: Column | str) -> Column:
    """Struct ``ok, scheme, host, path`` of a URL, computed once per row.

    ``ok`` is false when the text is not a URL; host and path are then null.
    ``scheme`` is lower case, ``host`` keeps its port and is decoded, ``path``
    is decoded.  An opaque URL such as ``mailto:x`` has an empty host and path.
    """
    return let(F.col(col) if isinstance(col, str) else col, _parts)


def with_url_parts(df: DataFrame, url_col: str, prefix: str = "u") -> DataFrame:
    """Add ``{prefix}_ok``, ``_scheme``, ``_host`` and ``_path`` columns."""
    p = df.withColumn(f"{prefix}__parts", url_parts(url_col))
    return p.withColumns({
        f"{prefix}_{f}": F.col(f"{prefix}__parts")[f] for f in ("ok", "scheme", "host", "path")
    }).drop(f"{prefix}__parts")


def with_url_key(df: DataFrame, url_col: str = "url", out: str = "url_key") -> DataFrame:
    """Add the feed identity key: host (port kept, one leading ``www.``
    removed) followed by the decoded path; null when the URL does not parse.

    URLs differing only in scheme, ``www.``, query or fragment share a key.
    """
    parts = with_url_parts(df, url_col, "_k")
    host = F.col("_k_host")
    host = F.when(host.startswith("www."), F.substring(host, 5, _BIG)).otherwise(host)
    keyed = parts.withColumn(out, F.when(F.col("_k_ok"), F.concat(host, F.col("_k_path"))))
    return keyed.drop("_k_ok", "_k_scheme", "_k_host", "_k_path")


def resolve_url(base: Column, location: Column) -> Column:
    """The address that ``location`` names when ``base`` refers to it.

    An absolute address stays as it is; ``//host/path`` takes the scheme of
    ``base``, ``/path`` its host too, and ``?query`` also its path.  Other paths
    start in the folder of ``base``.  ``.`` and ``..`` in paths are resolved.
    """
    part = lambda pattern: F.regexp_extract(base, pattern, 1)
    host, path, folder = part(r"^([^:/?#]+://[^/?#]*)"), part(r"^([^?#]*)"), part(r"^[^:/?#]+://[^/?#]*(/(?:[^?#]*/)?)")

    def walked(address: Column) -> Column:
        route, rest = F.regexp_extract(address, r"^([^?#]*)", 1), F.regexp_extract(address, r"^[^?#]*(.*)", 1)
        step = lambda done, name: (
            F.when(name == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
            .when(name == ".", done).otherwise(F.concat(done, F.array(name))))
        names = F.aggregate(F.slice(F.split(route, "/"), 2, _BIG), F.array().cast("array<string>"), step)
        ending = F.when(route.rlike(r"/\.\.?\z") & (F.size(names) > 0), "/").otherwise("")
        return F.concat(F.lit("/"), F.array_join(names, "/"), ending, rest)

    dotted = lambda address: F.when(address.contains("/."), walked(address)).otherwise(address)
    return (
        F.when(location.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), location)
        .when(location.startswith("//"), F.concat(part("^([^:/?#]+:)"), location))
        .when(location.startswith("/"), F.concat(host, dotted(location)))
        .when(location.startswith("?"), F.concat(path, location))
        .otherwise(F.concat(host, dotted(F.concat(F.when(folder == "", "/").otherwise(folder), location))))
    )


def hostname(host: Column) -> Column:
    """Host without port and square brackets."""
    bracket = F.regexp_extract(host, r"^\[([^\]]*)\]", 1)
    no_port = F.regexp_replace(host, r":[0-9]*\z", "")
    return F.when(host.startswith("[") & (F.locate("]", host) > 0), bracket).otherwise(no_port)


def with_fetchable(df: DataFrame, url_col: str = "url", out: str = "fetchable") -> DataFrame:
    """Add ``out``: an http(s) URL whose host, with port and brackets
    removed (and also as written), is neither ``localhost`` nor loopback."""
    parts = with_url_parts(df, url_col, "_f").withColumn("_f_name", hostname(F.col("_f_host")))
    name, host = F.col("_f_name"), F.col("_f_host")
    local = (F.lower(name) == "localhost") | name.rlike(_LOOPBACK) | host.rlike(_LOOPBACK)
    flag = F.coalesce(
        F.col("_f_ok") & F.col("_f_scheme").isin("http", "https") & (host != "") & (name != "") & ~local,
        F.lit(False),
    )
    return parts.withColumn(out, flag).drop("_f_ok", "_f_scheme", "_f_host", "_f_path", "_f_name")


def with_reject_reason(df: DataFrame, nick_col: str = "nick", url_col: str = "url",
                       out: str = "reject_reason") -> DataFrame:
    """Add ``incomplete``, ``not_a_feed`` or null (valid) for a candidate feed.

    Incomplete: nick or URL empty, a nick with no ASCII word character, or a
    URL that does not parse with a scheme.  Not a feed: the URL, query and
    fragment included, does not end in ``/twtxt.txt``, ``/twtxt`` or ``.txt``.
    """
    n, u = F.col(nick_col), F.col(url_col)
    parts = with_url_parts(df, url_col, "_v")
    incomplete = (
        n.isNull() | u.isNull() | (n == "") | (u == "") | ~n.rlike("[A-Za-z0-9_]")
        | ~F.col("_v_ok") | (F.col("_v_scheme") == "")
    )
    reason = (
        F.when(incomplete, F.lit("incomplete"))
        .when(~u.rlike(FEED_FILE_PATTERN), F.lit("not_a_feed"))
        .otherwise(F.lit(None).cast("string"))
    )
    return parts.withColumn(out, reason).drop("_v_ok", "_v_scheme", "_v_host", "_v_path")
