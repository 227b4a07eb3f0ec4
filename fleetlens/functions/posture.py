"""Security, resilience and backup labels of an instance row.

Each label has its own rule for NULL inputs, which differs by field: a NULL
multi-AZ flag reads 'True', a NULL public flag reads 'False' but still counts
as public, a NULL encryption flag is 'Unencrypted' but counts in neither
total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_date_value


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _is_false(c: Column) -> Column:
    return F.coalesce(~c, F.lit(False))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition, NULL counting as 0."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def multiaz_status(multiaz: str | Column = "multiaz") -> Column:
    return F.when(_is_false(_col(multiaz)), F.lit("False")).otherwise(F.lit("True"))


def public_status(public: str | Column = "publiclyaccessible") -> Column:
    return F.when(_is_true(_col(public)), F.lit("True")).otherwise(F.lit("False"))


def public_flag(public: str | Column = "publiclyaccessible") -> Column:
    """1 unless the instance is known not to be public."""
    return F.when(_is_false(_col(public)), F.lit(0)).otherwise(F.lit(1))


def encryption_status(encrypted: str | Column = "storageencrypted") -> Column:
    return F.when(_is_true(_col(encrypted)), F.lit("Encrypted")).otherwise(F.lit("Unencrypted"))


def autoscaling_status(max_storage: str | Column = "maxallocatedstorage") -> Column:
    c = _col(max_storage)
    return F.when(c.isNotNull() & (c != 0), F.lit("True")).otherwise(F.lit("False"))


def maintenance_window_status(window: str | Column = "preferredmaintenancewindow") -> Column:
    return F.when(_col(window).isNotNull(), F.lit("True")).otherwise(F.lit("False"))


def insights_mode(mode: str | Column = "databaseinsightsmode") -> Column:
    return F.when(_is_true(_col(mode) == "advanced"), F.lit("Advanced")).otherwise(F.lit("Standard"))


def auto_minor_status(auto: str | Column = "autominorversionupgrade") -> Column:
    return F.when(_is_true(_col(auto)), F.lit("True")).otherwise(F.lit("False"))


def backup_status(retention: str | Column = "backupretentionperiod") -> Column:
    return F.when(_is_true(_col(retention) >= 1), F.lit("BackupEnabled")).otherwise(F.lit("BackupNotEnabled"))


def certificate_active(validtill: str | Column, as_of: date | str) -> Column:
    """True when the first 10 characters of the expiry text are a date after
    ``as_of``; missing or malformed dates are not active."""
    expiry = F.substring(_col(validtill), 1, 10).try_cast("date")
    return _is_true(expiry > F.lit(to_date_value(as_of)))


def certificate_status(validtill: str | Column, as_of: date | str) -> Column:
    return F.when(certificate_active(validtill, as_of), F.lit("Active")).otherwise(F.lit("Expired"))


#: Support-phase labels: the default set, and the "standalone" set, which
#: tells "no end date known" apart and calls ended support "End of Life".
SUPPORT_LABELS = {
    "default": ("Standard Support", "Standard Support", "Extended Support", "End of Extended Support"),
    "standalone": ("No EOS Data", "Standard Support", "Extended Support", "End of Life"),
}


def support_status(
    standard_end: str | Column, extended_end: str | Column, as_of: date | str, labels: str = "default"
) -> Column:
    """Support phase at ``as_of`` from 'yyyy-MM-dd' end dates.

    Support ends on the end date itself.  No standard end date means the
    version is still in standard support (labelled 'No EOS Data' with
    ``labels="standalone"``).
    """
    no_dates, standard, extended, ended = SUPPORT_LABELS[labels]
    day = F.lit(to_date_value(as_of))
    std = _col(standard_end).try_cast("date")
    ext = _col(extended_end).try_cast("date")
    return (
        F.when(std.isNull(), F.lit(no_dates))
        .when(_is_true(std > day), F.lit(standard))
        .when(_is_true(ext > day), F.lit(extended))
        .otherwise(F.lit(ended))
    )


def processor_type(instance_class: str | Column = "dbinstanceclass") -> Column:
    c = _col(instance_class)
    return (
        F.when(_is_true(c.contains("db.serverless")), F.lit("Serverless"))
        .when(_is_true(c.contains("g.") | c.contains("gd.")), F.lit("Graviton"))
        .otherwise(F.lit("x86 (Intel/AMD)"))
    )


#: Console address of one database, by account, region and instance name.
CONSOLE_LINK = (
    "https://{account}.signin.aws.amazon.com/console/rds?region={region}"
    "#database:id={instance};is-cluster=false;tab={tab}"
)


def console_link(tab: str = "configuration") -> Column:
    """Per-row link to the database's console page (NULL when a part is NULL)."""
    account, region, instance = F.col("accountid"), F.col("region"), F.col("dbinstanceidentifier")
    head, rest = CONSOLE_LINK.split("{account}", 1)
    middle, rest = rest.split("{region}", 1)
    before_id, rest = rest.split("{instance}", 1)
    return F.concat(
        F.lit(head), account, F.lit(middle), region, F.lit(before_id), instance, F.lit(rest.replace("{tab}", tab))
    )
