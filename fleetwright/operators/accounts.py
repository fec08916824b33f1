"""Select each site's admin account and mask its password."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The login and role that identify an admin, and the id of the initial account on a new install.
_ADMIN_LOGIN = "admin"
_ADMIN_ROLE = "administrator"
_FIRST_USER_ID = 1


def pick_admins(
    sites: DataFrame,
    users: DataFrame,
    login: str | None = _ADMIN_LOGIN,
    user_id: int | None = None,
) -> DataFrame:
    """Add each site's admin ``user_id`` and the rule that selected it (``picked_by``).

    In order of precedence: the given ``user_id``, the lowest id matching ``login`` (pass None to skip this step),
    the lowest id with the administrator role, then 1. ``users`` must contain a single environment.
    """
    has_login = F.col("user_login") == login
    has_role = F.col("user_role") == _ADMIN_ROLE
    candidates = (
        users.filter(has_login | has_role)
        .groupBy("site")
        .agg(
            F.min(F.when(has_login, F.col("id"))).alias("login"),
            F.min(F.when(has_role, F.col("id"))).alias("role"),
        )
    )
    ids_by_rule = {
        "id": F.lit(user_id),
        "login": F.col("login"),
        "role": F.col("role"),
        "default": F.lit(_FIRST_USER_ID),
    }
    rule = F.coalesce(
        *(
            F.when(candidate_id.isNotNull(), name)
            for name, candidate_id in ids_by_rule.items()
        )
    )
    return sites.join(candidates, "site", "left").select(
        *sites.columns,
        F.coalesce(*ids_by_rule.values()).alias("user_id"),
        rule.alias("picked_by")
    )


def mask_users(users: DataFrame, accounts: DataFrame, token: str) -> DataFrame:
    """Replace ``user_pass`` with ``token`` for users matching a ``site`` and ``user_id`` in ``accounts``."""
    masks = accounts.select(
        "site", F.col("user_id").alias("id"), F.lit(token).alias("mask")
    )
    masked = users.join(masks, ["site", "id"], "left").withColumn(
        "user_pass", F.coalesce("mask", "user_pass")
    )
    return masked.select(users.columns)
