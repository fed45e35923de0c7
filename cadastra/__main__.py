"""Command line: ``python -m cadastra {setup,extract,load,full} --registry DIR --warehouse DIR``.

* ``setup``   create the warehouse tables if absent;
* ``extract`` expand the landed archives of the recently updated months;
* ``load``    load the recently updated months that are already staged;
* ``full``    expand, read and load the recently updated months that are
  listed and complete, oldest first;
* ``search``  print one page of the stored history as JSON lines:
  all months (``--limit/--offset`` or ``--after CNPJ,MONTH``), one lead
  (``--cnpj`` with ``--month``; without it, every month of that lead), or
  a month's leads by ``--uf``, ``--cnae``, or ``--cnae --municipio --uf``.

Months come from the stored listings with ``--as-of`` (default: now, UTC)
and ``--days`` (default 15).  Each month is loaded with the same rules as
the library's month load, so repeating a command changes nothing.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import os

from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadastra")
    parser.add_argument("command", choices=["setup", "extract", "load", "full", "search"])
    parser.add_argument("--registry", help="folder of the registry tables (all commands but search)")
    parser.add_argument("--warehouse", required=True, help="warehouse root (shared storage)")
    parser.add_argument("--as-of", default=None, help="instant the window ends, ISO 8601 (default: now, UTC)")
    parser.add_argument("--days", type=int, default=15)
    parser.add_argument("--allow-partial", action="store_true",
                        help="full: load a month even when one of its needed archives is corrupt")
    parser.add_argument("--encoding", default="ISO-8859-1", help="full: text encoding of the delivered files (ISO-8859-1, UTF-8)")
    found = parser.add_argument_group("search")
    for name in ("--month", "--cnpj", "--uf", "--cnae", "--municipio", "--after"):
        found.add_argument(name)
    found.add_argument("--limit", type=int, default=100)
    found.add_argument("--offset", type=int, default=0)
    args = parser.parse_args(argv)
    if args.command != "search" and not args.registry:
        parser.error(f"{args.command} needs --registry")
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("cadastra")

    from cadastra.operators import manifest
    from cadastra.plans import ingest, jobs, pipeline
    from cadastra.plans.warehouse import Warehouse
    from cadastra.session import build_session
    from cadastra.sources.registry import first_publication, read_table

    spark = build_session()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "search":
        from pyspark.errors import AnalysisException

        try:
            page = _search(wh.read("leads"), args)
        except AnalysisException as e:
            parser.error(f"no lead history under {args.warehouse}: {e.getMessage()[:200]}")
        except ValueError as e:
            parser.error(str(e))
        for row in page.collect():
            print(json.dumps(row.asDict(), ensure_ascii=False))
        return 0
    wh.setup()
    if args.command == "setup":
        return 0
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).isoformat()
    listings = read_table(spark, args.registry, "listagens")
    if args.command in ("extract", "load"):
        months = [r["mes"] for r in manifest.updated_months(listings, as_of, args.days).orderBy("ordem").collect()]
    else:
        files = read_table(spark, args.registry, "arquivos")
        plan = manifest.refresh_plan(listings, files, as_of, args.days).orderBy("ordem").collect()
        months = [r["mes"] for r in plan if r["carregar"]]
        skipped = [r["mes"] for r in plan if not r["carregar"]]
        if skipped:
            log.warning("not loadable now (unlisted or incomplete): %s", skipped)
    if not months:
        log.info("no updated months")
        return 0
    log.info("months: %s", months)
    extracted = os.path.join(args.warehouse, "extracted")
    if args.command == "extract":
        ingest.log_failures(jobs.expand_landed(spark, args.registry, "extract", months, extracted)[1])
    elif args.command == "load":
        est, emp, cn, mu = (read_table(spark, args.registry, n) for n in ("estabelecimentos", "empresas", "cnaes", "municipios"))
        staged = {r[0] for r in est.select("data_referencia").distinct().collect()}
        for month in months:
            if month not in staged:
                log.warning("month %s has no staged rows; skipped", month)
                continue

            def pick(df, m=month):
                return df.where(F.col("data_referencia") == m)

            pipeline.month_load(
                wh, pick(first_publication(est, month)), pick(first_publication(emp, month)), pick(cn), pick(mu), month
            )
    else:
        for month in months:
            jobs.ingest_month(spark, args.registry, wh, month, build=True, target=extracted,
                              allow_partial=args.allow_partial, encoding=args.encoding)
    log.info("done")
    return 0


def _search(history, args):
    """The page a search asks for; pages hold at most the maximum page size."""
    from cadastra.operators import search

    if args.cnpj:
        return search.get_lead(history, args.cnpj, args.month) if args.month else search.lead_history_of(history, args.cnpj)
    if args.month is None:
        after = tuple(args.after.split(",", 1)) if args.after else None
        if after is not None and len(after) != 2:
            raise ValueError("--after takes CNPJ,MONTH for the list of all months")
        return search.list_leads(history, args.limit, args.offset, after)
    if args.cnae and args.municipio and args.uf:
        return search.by_cnae_municipio_uf(history, args.cnae, args.municipio, args.uf, args.month, args.limit,
                                           args.offset, args.after)
    if args.uf and not (args.cnae or args.municipio):
        return search.by_uf(history, args.uf, args.month, args.limit, args.offset, args.after)
    if args.cnae and not (args.uf or args.municipio):
        return search.by_cnae(history, args.cnae, args.month, args.limit, args.offset, args.after)
    raise ValueError("with --month, search by --uf, by --cnae, or by --cnae --municipio --uf")


if __name__ == "__main__":
    raise SystemExit(main())
