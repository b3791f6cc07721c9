"""Page addresses: hosts, path parts, parameters and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import Tables


def address_parts(url: Column) -> dict[str, Column]:
    """Host, path parts, route and parameters of an address, nothing decoded. All are
    null without ``://``; what follows ``#`` is ignored."""
    address = F.substring_index(url, "#", 1)
    inner = F.when(F.contains(address, F.lit("://")), F.regexp_replace(address, "^.*?://", ""))
    host = F.regexp_extract(inner, "^[^/?]*", 0)
    path = F.array_remove(F.split(F.regexp_extract(inner, r"^[^/?]*([^?]*)", 1), "/"), "")
    given = F.filter(F.split(F.regexp_extract(inner, r"^[^?]*\?(?s:(.*))", 1), "&"), lambda p: F.instr(p, "=") > 1)
    return {
        "host": F.lower(host), "path_parts": path,
        "route": F.concat(F.lit("/"), F.array_join(F.filter(path, lambda p: ~p.rlike("[0-9]")), "/")),
        "param_keys": F.transform(given, lambda p: F.substring_index(p, "=", 1)),
        "param_values": F.transform(given, lambda p: F.regexp_replace(p, "^[^=]*=", "")),
    }


def page_url_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the parts of its address and the number of pages on its route."""
    pages = Tables(spark, folder).pages.select("page_id", "url")
    parts = pages.select("page_id", *[c.alias(name) for name, c in address_parts(F.col("url")).items()])
    routes = parts.dropna(subset=["host"]).groupBy("host", "route").agg(F.count("*").alias("route_pages"))
    return parts.join(routes, ["host", "route"], "left").select(
        "page_id", "host", "path_parts", "route", "param_keys", "param_values", "route_pages")


PAGE_URL_ROUTES_SQL = r"""
WITH a AS (SELECT page_id, split_part(url, '#', 1) AS u FROM pages),
b AS (SELECT page_id, CASE WHEN contains(u, '://') THEN substr(u, strpos(u, '://') + 3) END AS r FROM a),
c AS (SELECT page_id, lower(regexp_extract(r, '^[^/?]*')) AS host, split_part(r, '?', 1) AS hp,
        CASE WHEN contains(r, '?') THEN substr(r, strpos(r, '?') + 1) ELSE left(r, 0) END AS q FROM b),
d AS (SELECT page_id, host,
        CASE WHEN contains(hp, '/') THEN list_filter(string_split(substr(hp, strpos(hp, '/')), '/'), lambda x: x <> '')
             WHEN hp IS NOT NULL THEN CAST([] AS VARCHAR[]) END AS path_parts,
        list_filter(string_split(q, '&'), lambda x: strpos(x, '=') > 1) AS p FROM c),
e AS (SELECT page_id, host, path_parts,
        '/' || array_to_string(list_filter(path_parts, lambda x: NOT regexp_matches(x, '[0-9]')), '/') AS route,
        list_transform(p, lambda x: split_part(x, '=', 1)) AS param_keys,
        list_transform(p, lambda x: substr(x, strpos(x, '=') + 1)) AS param_values FROM d)
SELECT page_id, host, path_parts, route, param_keys, param_values,
  CASE WHEN host IS NOT NULL THEN count(*) OVER (PARTITION BY host, route) END AS route_pages FROM e
"""
