"""Reset the admin password of local sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.accounts import mask_users, pick_admins
from fleetwright.settings import LOCAL
from fleetwright.sources.workspace import Fleet, Source


def reset_admin_password(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    login: str = "admin",
    user_id: int | None = None
) -> DataFrame:
    """Replace each local site's admin password with the mask token and report the selected user.

    Unless a ``user_id`` is given, the admin is the user with this ``login``, falling back to the first
    administrator and then to user 1. The result contains no passwords.
    """
    fleet = Fleet(spark, source, site)
    users = fleet.table("wp_users", LOCAL)
    logins = users.select("site", F.col("id").alias("user_id"), "user_login")
    admins = (
        pick_admins(
            fleet.table("installs", LOCAL).select("site"), users, login, user_id
        )
        .join(logins, ["site", "user_id"], "left")
        .withColumn("updated", F.col("user_login").isNotNull())
    )
    with fleet.run("reset_admin_password", login=login, user_id=user_id) as run:
        report = run.save("report", admins)
        run.stage(
            {"wp_users": mask_users(users, report, fleet.settings.mask_token)}, LOCAL
        )
    return report
