"""Files of providers with different layouts load into one store."""

import datetime as dt

from fundscope.plans.providers import ingest_providers
from fundscope.schema import FEED_FILES_SCHEMA
from fundscope.sources.feeds import FeedLayout
from fundscope.sources.store import HoldingsStore

LAYOUTS = {  # made-up providers
    "first": FeedLayout(),
    "tabs": FeedLayout(separator="\t", header_row=1, headers={"Symbol": "Ticker", "Title": "Name", "Share": "Weight (%)", "Worth": "Market Value"}),
    "comma": FeedLayout(separator="|", decimal_comma=True, header_row=0, fractions=("Weight (%)",), headers={"Kürzel": "Ticker", "Titel": "Name", "Anteil": "Weight (%)", "Wert": "Market Value"}),
}
TEXTS = {
    "A": 'About\nTicker,Name,Weight (%),Market Value\nx,"Bond, long",5.123,10.5\n',
    "B": 'About\nSymbol\tTitle\tShare\tWorth\tTicker\nx\t"Bond, long"\t5.123\t10.5\tother\n',
    "C": 'Kürzel|Titel|Anteil|Wert\r\nnone|Zero|0,0|1\r\n"x"|"Bond, long"|"0,05123"|10,5\r\ny|Pipe "n" dot|-0,01|1.000,5\r\n',
    "D": "Kürzel;Titel\nbroken",
    "E": "Ticker,Name,Weight (%)\nx,Bond,1\n",
}


def test_each_file_is_read_in_its_layout(spark, scratch):
    day = dt.date(2026, 1, 5)
    files = spark.createDataFrame([(f"{f}.csv", f, day, dt.datetime(2026, 1, 6), text) for f, text in TEXTS.items()], FEED_FILES_SCHEMA)
    funds = [("A", "first"), ("B", "tabs"), ("C", "comma"), ("D", "comma"), ("E", "nobody")]
    registry = spark.createDataFrame([(f, "", "", 1, p) for f, p in funds], "etf_code string, name string, url string, header_row int, provider string")
    store = HoldingsStore(spark, f"{scratch}/store")
    rows = ingest_providers(files, registry, LAYOUTS, store, f"{scratch}/report").collect()
    found = {(r.etf_code, r.row_pos): (r.provider, r.ticker, r.name, r.weight_pct, r.market_value) for r in rows}
    assert found == {
        ("A", 1): ("first", "x", "Bond, long", 5.123, 10.5),
        ("B", 1): ("tabs", "x", "Bond, long", 5.123, 10.5),
        ("C", 2): ("comma", "x", "Bond, long", 5.123, 10.5),
        ("C", 3): ("comma", "y", 'Pipe "n" dot', -1.0, None),
    }
    reasons = {r.etf_code: r.reason for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert reasons == {"A": None, "B": None, "C": None, "D": "missing_weight_column", "E": "unknown_feed"}
    assert store.read().count() == 4
    assert ingest_providers(files, registry, LAYOUTS, store, f"{scratch}/again").isEmpty()
