"""Recognise companies known only by misspelt names, towns and contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.common import materialize

ACCENTED, PLAIN = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ", "AAAAAACEEEEIIIINOOOOOUUUUY"
# Pieces of a name that are looked up: so many letters each, and so many of a name's rarest.
# Short pieces serve names of which little else than frequent words is spelt right.
LETTERS, RAREST = (5, 3), 6
# Once its rarer keys bring so many names, a client needs no further key.
ENOUGH = 100
# Least likeness (0 to 1) of name and town together, without and with an equal phone or e-mail.
# Without one, the name alone must be as much alike: many companies share a town.
ALIKE, ALIKE_WITH_CONTACT = 0.7, 0.5
# The best company must be this much more alike than the next one.
AHEAD = 0.05


def plain(text: Column) -> Column:
    """Capital letters without accents."""
    return F.translate(F.upper(text), ACCENTED, PLAIN)


def _likeness(a: str, b: str) -> Column:
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.coalesce(1 - F.levenshtein(a, b) / longest, F.lit(0.0))


def _pieces() -> Column:
    """Pieces of ``nome``, each with the state."""
    def of(letters: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("nome") - letters + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat_ws("|", "uf", F.col("nome").substr(at, F.lit(letters))))

    return F.array_distinct(F.concat(*map(of, LETTERS)))


def _contacts() -> Column:
    return F.array_compact(F.array(F.concat(F.lit("t|"), "telefone"), F.concat(F.lit("e|"), F.lower("email"))))


def _companies(leads: DataFrame, *compared: str) -> DataFrame:
    """A row for all leads that are equal in what is compared, with their first and last company.

    Two companies are enough: where more are equally good, none is ahead.
    """
    ends = F.array(F.min("empresa"), F.max("empresa"))
    return leads.groupBy(*compared).agg(F.array_distinct(ends).alias("empresas"))


def recognised(clients: DataFrame, leads: DataFrame) -> DataFrame:
    """``cliente, empresa`` for every client: the root of the company it is, or NULL.

    ``clients`` holds ``cliente`` (distinct), ``nome``, ``municipio_nome``,
    ``uf``, ``telefone`` and ``email``, any of them NULL.  A client is compared
    with the names that share one of its rarest keys, so frequent words such as
    legal forms bring no candidates as long as a name has anything rarer.

    A company may have very many leads, and as many clients may be its.  So each
    distinct name is compared once, however many leads bear it, and a pair is
    only shuffled if its names are alike.
    """
    def prepared(df: DataFrame, row: Column, name: Column) -> DataFrame:
        state = F.coalesce("uf", F.lit("")).alias("uf")
        return df.select(row, plain(name).alias("nome"), plain(F.col("municipio_nome")).alias("cidade"), state, _contacts().alias("contatos"))

    asked = materialize(prepared(clients, F.col("cliente"), F.col("nome")))
    known = prepared(leads, F.substring("cnpj", 1, 8).alias("empresa"), F.coalesce("razao_social", "nome_fantasia")).where("nome is not null")
    places = materialize(_companies(known, "uf", "nome", "cidade"))
    reached = materialize(_companies(known.withColumn("chave", F.explode("contatos")), "chave", "uf", "nome", "cidade"))
    names = places.select("uf", "nome").distinct().select(F.explode(_pieces()).alias("chave"), F.col("nome").alias("b_nome"))

    common = names.select("chave").unionByName(reached.select("chave")).groupBy("chave").agg(F.count("*").alias("names"))
    keys = asked.select("cliente", F.explode(F.concat(F.coalesce(_pieces(), F.array().cast("array<string>")), "contatos")).alias("chave"))
    rarest = Window.partitionBy("cliente").orderBy("names", "chave")
    ranked = keys.join(common, "chave").withColumn("_n", F.row_number().over(rarest)).where(F.col("_n") <= RAREST)
    rarer = F.sum("names").over(rarest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("names")
    rare = ranked.withColumn("_rarer", rarer).where(F.col("_rarer") < ENOUGH).select("cliente", "chave")
    a = asked.select("cliente", "uf", F.col("nome").alias("a_nome"), F.col("cidade").alias("a_cidade"))
    chosen = materialize(rare.join(a, "cliente"))

    b = reached.withColumnsRenamed({"uf": "b_uf", "nome": "b_nome", "cidade": "b_cidade"})
    longest, shortest = (f(F.length("a_nome"), F.length("b_nome")) for f in (F.greatest, F.least))
    likeness = _likeness("a_nome", "b_nome")
    alike_names = chosen.join(names, "chave").where((shortest >= ALIKE * longest) & (likeness >= ALIKE))
    named = materialize(alike_names.select("cliente", "uf", "a_cidade", "b_nome", likeness.alias("name")).distinct())
    in_places = named.join(places.select("uf", F.col("nome").alias("b_nome"), F.col("cidade").alias("b_cidade"), "empresas"), ["uf", "b_nome"])
    # An equal contact counts whether it is rare or only the name is.
    theirs = named.join(asked.select("cliente", F.explode("contatos").alias("chave")), "cliente")
    in_contact = chosen.join(b, "chave").withColumn("name", likeness).drop("b_uf", "a_nome").unionByName(theirs.join(b.withColumnRenamed("b_uf", "uf"), ["chave", "uf", "b_nome"]))

    alike = 0.7 * F.col("name") + 0.3 * _likeness("a_cidade", "b_cidade")
    fitting = [
        pairs.select("cliente", "empresas", alike.alias("alike")).where(F.col("alike") >= least).select(
            "cliente", F.explode("empresas").alias("empresa"), (F.col("alike") + more).alias("alike"))
        for pairs, least, more in ((in_places, ALIKE, 0), (in_contact, ALIKE_WITH_CONTACT, 1))]
    companies = fitting[0].unionByName(fitting[1]).groupBy("cliente", "empresa").agg(F.max("alike").alias("alike"))
    best = Window.partitionBy("cliente").orderBy(F.desc("alike"), "empresa")
    first = companies.select("cliente", "empresa", F.row_number().over(best).alias("_n"), (F.col("alike") - F.coalesce(F.lead("alike").over(best), F.lit(0.0))).alias("_ahead"))
    return asked.select("cliente").join(first.where((F.col("_n") == 1) & (F.col("_ahead") >= AHEAD)), "cliente", "left").select("cliente", "empresa")
