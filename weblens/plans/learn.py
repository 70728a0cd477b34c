"""Learned host labels.

* ``infer_host_country`` learns from lookup hosts with a country which parts
  of host names go with which country (domain labels with digits masked, the
  last two and three labels, IPv4 and IPv6 prefixes).  It suggests the usual country
  of the part that tells most, for log hosts the lookup lacks or labels
  Unknown Location.  The confidence is the share of that country among the
  part's known hosts, drawn towards the country's overall share where these are few.
* ``robot_host_detection`` learns from matched hosts whether request
  behaviour looks automated, with hosts labelled Robot as positives, and
  scores unlabelled hosts.  Features are per-host request statistics only
  (robots.txt share, URL diversity, query share, errors, HEAD requests,
  referer and agent patterns, active hours and span), never the host's name; the model is a
  logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clf import clf_fields
from weblens.functions.logline import ascii_lower, log_host, log_url
from weblens.operators.lookup import host_country
from weblens.sources.store import pinned

#: The lookup label that means "country not known".
UNKNOWN = "Unknown Location"
#: The lookup label of automated clients.
ROBOT = "Robot"
#: Lookup labels that are no countries.
NOT_COUNTRIES = (UNKNOWN, ROBOT, "Intranet", "Anonymous Proxy", "Satellite Provider")
#: A name part's known hosts are mixed with so many imagined ones of the usual countries.
IMAGINED_HOSTS = 1
#: Agent fragments typical of automated clients (case-insensitive).
BOT_AGENT_PATTERN = "(?i)(bot|crawl|spider|slurp|fetch|curl|wget|python|java/|scrapy|httpclient)"

_IPV4 = r"^\d{1,3}(\.\d{1,3}){3}$"


def host_name_tokens(host: Column | str = "host") -> Column:
    """Tokens describing a host name, for hashing into features."""
    h = ascii_lower(F.col(host) if isinstance(host, str) else host)
    parts = F.split(h, r"\.")
    colon = F.split(h, ":")
    dns = F.concat(
        F.transform(parts, lambda p: F.concat(F.lit("l:"), F.regexp_replace(p, "[0-9]+", "#"))),
        F.array(
            F.concat(F.lit("s2:"), F.array_join(F.slice(parts, -2, 2), ".")),
            F.concat(F.lit("s3:"), F.array_join(F.slice(parts, -3, 3), ".")),
        ),
    )
    ipv4 = F.array(
        F.concat(F.lit("p1:"), F.array_join(F.slice(parts, 1, 1), ".")),
        F.concat(F.lit("p2:"), F.array_join(F.slice(parts, 1, 2), ".")),
        F.concat(F.lit("p3:"), F.array_join(F.slice(parts, 1, 3), ".")),
    )
    ipv6 = F.array(
        F.concat(F.lit("v2:"), F.array_join(F.slice(colon, 1, 2), ":")),
        F.concat(F.lit("v3:"), F.array_join(F.slice(colon, 1, 3), ":")),
    )
    return F.when(h.rlike(_IPV4), ipv4).when(h.contains(":"), ipv6).otherwise(dns)


def labelled_hosts(lookup: DataFrame, not_countries: tuple[str, ...] = NOT_COUNTRIES) -> DataFrame:
    """Lookup hosts whose label is a country."""
    return host_country(lookup).where(~F.col("country").isin(*not_countries) & (F.trim("country") != ""))


def name_parts(hosts: DataFrame) -> DataFrame:
    """One row for each different part of each host's name."""
    return hosts.withColumn("part", F.explode(F.array_distinct(host_name_tokens("host"))))


def learn_parts(known: DataFrame) -> DataFrame:
    """For every name part of ``known`` hosts, its most telling country and the confidence in it."""
    overall = known.groupBy("country").count()
    share = overall.select("country", (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))  # a row per country
    counts = name_parts(known).groupBy("part", "country").count()
    hosts = counts.groupBy("part").agg(F.sum("count").alias("hosts"))
    likely = counts.join(share, "country").join(hosts, "part").withColumn(
        "confidence", (F.col("count") + IMAGINED_HOSTS * F.col("share")) / (F.col("hosts") + IMAGINED_HOSTS)
    )
    best = F.max(F.struct("confidence", "country")).alias("best")
    return likely.groupBy("part").agg(best).select("part", "best.confidence", F.col("best.country").alias("suggested_country"))


def suggest(parts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``suggested_country`` and ``confidence`` to ``hosts``; both are NULL if no part of the name is known."""
    met = name_parts(hosts.select("host")).join(pinned(parts, "name-parts"), "part")
    best = met.groupBy("host").agg(F.max(F.struct("confidence", "suggested_country")).alias("best"))
    return hosts.join(best, "host", "left").select(*hosts.columns, "best.suggested_country", "best.confidence")


def infer_host_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggested countries for log hosts the lookup lacks or labels Unknown Location.

    Columns: host, n (its log lines), current_label (NULL or Unknown
    Location), suggested_country, confidence.
    """
    counts = lines.select(log_host("line").alias("host")).groupBy("host").agg(F.count("*").alias("n"))
    open_label = F.col("country").isNull() | (F.col("country") == UNKNOWN)
    targets = counts.join(host_country(lookup), "host", "left").where(open_label & (F.col("host") != ""))
    return suggest(learn_parts(labelled_hosts(lookup)), targets.select("host", "n", F.col("country").alias("current_label")))


BEHAVIOUR_FEATURES = (
    "log_lines", "robots_share", "query_share", "url_diversity", "error_share",
    "head_share", "no_referer_share", "bot_agent_share", "active_hours", "log_span",
)


def host_behaviour(lines: DataFrame) -> DataFrame:
    """Per-host request statistics used to tell automated clients from people."""
    parsed = lines.select(
        log_host("line").alias("host"), log_url("line").alias("url"), clf_fields("line").alias("p")
    )
    per_host = parsed.groupBy("host").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("url").startswith("/robots.txt")).alias("robots"),
        F.count_if(F.col("url").contains("?")).alias("with_query"),
        F.count_if("p.ok").alias("ok"),
        F.count_if(F.col("p.status") >= 400).alias("errors"),
        F.count_if(F.col("p.method") == "HEAD").alias("head"),
        F.count("p.referer").alias("with_referer"),
        F.count_if(F.col("p.referer") == "-").alias("no_referer"),
        F.count_if(F.col("p.agent").rlike(BOT_AGENT_PATTERN)).alias("bot_agent"),
        F.approx_count_distinct(F.hour("p.ts")).alias("hours"),
        F.min("p.ts").alias("first"),
        F.max("p.ts").alias("last"),
    )
    urls = parsed.where(F.col("url").isNotNull()).select("host", "url").distinct().groupBy("host").agg(
        F.count("*").alias("urls")
    )
    both = per_host.join(urls, "host", "left")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return both.select(
        "host", "n",
        F.log1p("n").alias("log_lines"),
        share("robots", "n").alias("robots_share"),
        share("with_query", "n").alias("query_share"),
        (F.coalesce(F.col("urls"), F.lit(0)) / F.col("n")).alias("url_diversity"),
        share("errors", "ok").alias("error_share"),
        share("head", "ok").alias("head_share"),
        share("no_referer", "with_referer").alias("no_referer_share"),
        share("bot_agent", "with_referer").alias("bot_agent_share"),
        (F.col("hours") / 24.0).alias("active_hours"),
        F.log1p(F.coalesce(F.unix_seconds("last") - F.unix_seconds("first"), F.lit(0))).alias("log_span"),
    )


def robot_model() -> Pipeline:
    """Behaviour features -> logistic regression (Robot vs other labels)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*BEHAVIOUR_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def robot_training_set(behaviour: DataFrame, lookup: DataFrame) -> DataFrame:
    """Matched hosts with a real label; ``label`` is 1.0 for Robot."""
    known = host_country(lookup).where((F.col("country") != UNKNOWN) & (F.col("country") != ""))
    return behaviour.join(known, "host", "inner").withColumn("label", (F.col("country") == ROBOT).cast("double"))


def robot_host_detection(lines: DataFrame, lookup: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Unlabelled client hosts scored for automated behaviour.

    Columns: host, n, current_label (NULL or Unknown Location), robot_score
    (model probability), is_robot (score at or above ``threshold``).
    """
    behaviour = pinned(host_behaviour(lines), "behaviour")
    model = robot_model().fit(robot_training_set(behaviour, lookup))
    targets = behaviour.join(host_country(lookup), "host", "left").where(
        F.col("country").isNull() | (F.col("country") == UNKNOWN)
    )
    scored = model.transform(targets).withColumn("robot_score", vector_to_array("probability")[1])
    return scored.select(
        "host", "n", F.col("country").alias("current_label"), "robot_score",
        (F.col("robot_score") >= threshold).alias("is_robot"),
    )
