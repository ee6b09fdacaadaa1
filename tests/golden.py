"""A small hand-checked scenario: CSV files as delivered, made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

FILES = [
    ("deals", "deals.csv", "marketing_source,deal,comments\n"
     "ms_fixed,FIXED 0,raw + 99\nms_flat,FLAT,raw + 10\nms_click,HYBRID,raw + 5 + clicks*2\n"),
    ("voluum_mapper", "voluum_mapper.csv", "voluum_brand,marketing_source\nbrand_a,ms_click\n"),
    ("central_mapping", "central_mapping.csv", "variants,std_operator,country\n"
     "acme_uk,AcmeLOLBet,GB\nacme_gb,AcmeLOLBet,GB\nzen_de,Zen,DE\n"),
    ("routy", "2024-10-26.csv",
     "date,marketing_source,operator,country,countryCode,rawEarnings,visits,signups\n"
     "2024/10/26 10:00:00,ms_click,acme_uk,,GB,100,3,1\n"
     "2024/10/26 10:00:00,ms_click,acme_uk,,GB,100,3,1\n"
     ",ms_flat,zen_de,DE,,20,1,0\n"
     "2024/10/26 11:00:00,ms_fixed,Zen,,DE,-50,1,0\n"
     "2024/10/26 12:00:00,ms_none,unknown,,FR,7,1,0\n"),
    ("routy", "2024-10-27.csv",
     "date,marketing_source,operator,country,countryCode,rawEarnings,visits,signups\n"
     "2024/10/27 09:00:00,ms_flat,zen_de,,DE,140,2,0\n"
     "2024/10/27 10:00:00,ms_click,acme_gb,,GB,,,\n"),
    ("manual", "2024-10-26.csv", "date,marketing_source,operator,raw_earnings,visits,signups\n"
     "2024-10-26 13:00:00,ms_flat,Acme Bet,1,1,0\n"),
    ("voluum", "2024-10-26.csv", "date,voluum_brand,clicks\n2024-10-26 10:00:00,brand_a,4\n"),
    ("voluum", "2024-10-27.csv", "date,voluum_brand,clicks\n2024-10-27 10:00:01,brand_a,9\n"),
    ("voluum", "2024-10-29.csv", "date,voluum_brand,clicks\n2024-10-29 10:00:00,brand_a,\n"),
    ("scrapers", "2024-10-26.csv", "date,marketing_source,operator,country,total_earnings,visits\n"
     "2024-10-26 23:00:00,ms_flat,zen_de,DE,100,5\n"),
    ("scrapers", "2024-10-27.csv", "date,marketing_source,operator,country,total_earnings,visits\n"
     "2024-10-27 23:00:00,ms_flat,zen_de,DE,150,6\n"),
    ("scrapers", "2024-10-29.csv", "date,marketing_source,operator,country,total_earnings,visits\n"
     "2024-10-29 23:00:00,ms_flat,zen_de,DE,180,7\n"),
]

RESTATED_TRAFFIC = ("routy", "2024-10-27.csv",
                    "date,marketing_source,operator,country,countryCode,rawEarnings,visits,signups\n"
                    "2024/10/27 09:00:00,ms_flat,zen_de,,DE,40,2,0\n")
REPRICED_DEALS = ("deals", "deals.csv", "marketing_source,deal,comments\n"
                  "ms_fixed,FIXED 0,raw + 99\nms_flat,FLAT,raw + 20\n"
                  "ms_click,HYBRID,raw + 5 + clicks*2\n")

BASE_TIME = dt.datetime(2024, 10, 30, 6, 0, 0)


def landing_frame(spark, files, start: dt.datetime = BASE_TIME, first_id: int = 0):
    rows = [(first_id + i, f"landing/{feed}/{name}", feed, start + dt.timedelta(minutes=i), body)
            for i, (feed, name, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, path string, feed string, "
                                       "landed_at timestamp_ntz, body string")


def as_dict(df, keys, value="total_commission"):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


D26, D27, D29 = dt.date(2024, 10, 26), dt.date(2024, 10, 27), dt.date(2024, 10, 29)


def day(d):
    return F.lit(d)
