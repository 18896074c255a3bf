"""Object keys: URL decoding and landing folder parsing."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data objects: currency=<coin>/year=<y>/month=<m>/day=<d>/<name>
DATA_KEY = r"^currency=([^/]*)/year=([^/]*)/month=([^/]*)/day=([^/]*)/([^/]+)$"
# Data objects the curation reads: the date folders are yyyy, MM and dd.
CURATED_DATA_KEY = r"^currency=([^/]*)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$"
# Delivery-failure objects: errors/year=<y>/month=<m>/day=<d>/hour=<h>/<error type>/<name>
ERROR_KEY = r"^errors/year=([^/]*)/month=([^/]*)/day=([^/]*)/hour=([^/]*)/([^/]+)/([^/]+)$"


def url_decode_or_keep(key: Column) -> Column:
    """``key`` URL-decoded (``+`` as space, ``%XX`` as UTF-8 bytes); unchanged if malformed."""
    return F.coalesce(F.try_url_decode(key), key)


def data_key_parts(key: Column, pattern: str = DATA_KEY) -> dict[str, Column]:
    """Folder values of a data object key, all null when the key is not one."""
    is_data = key.rlike(pattern)
    names = ["currency", "year", "month", "day", "name"]
    return {n: F.when(is_data, F.regexp_extract(key, pattern, i + 1)) for i, n in enumerate(names)}


def error_key_parts(key: Column) -> dict[str, Column]:
    """Folder values of a delivery-failure object key, null when the key is not one."""
    is_error = key.rlike(ERROR_KEY)
    names = ["year", "month", "day", "hour", "error_type", "name"]
    return {n: F.when(is_error, F.regexp_extract(key, ERROR_KEY, i + 1)) for i, n in enumerate(names)}


# A folder name takes 255 bytes, and escaping can treble a coin's.  Longer coins are shortened and end in a digest.
LONGEST_COIN_FOLDER = 80
SHORTENED = "~[0-9a-f]{64}$"


def coin_folder(coin: Column) -> Column:
    """The folder value for ``coin``: the coin itself, or a short form if it is too long for a folder name."""
    short = F.concat(F.substring(coin, 1, 20), F.lit("~"), F.sha2(coin, 256))
    return F.when(F.octet_length(coin) > LONGEST_COIN_FOLDER, short).otherwise(coin)


def in_coin_folders(folder: Column, coins: Iterable[str]) -> Column:
    """Whether ``folder``, a value read from a path, is that of one of ``coins``; the empty coin's reads as null."""
    coins = list(coins)
    names = [c if len(c.encode()) <= LONGEST_COIN_FOLDER else f"{c[:20]}~{sha256(c.encode()).hexdigest()}" for c in coins]
    return folder.isin(names) | (folder.isNull() if "" in coins else F.lit(False))


def coin_from_folder(folder: Column, stored: Column) -> Column:
    """The coin of a row in ``folder``; ``stored`` tells it where the folder's name can't."""
    return F.when(folder.isNull() | folder.rlike(SHORTENED), F.coalesce(stored, folder, F.lit(""))).otherwise(folder)
