"""Jobs that protect the person master table (``profiles``) and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.functions.hashing import DEFAULT_SALT
from shroud.operators import access as A
from shroud.operators import privacy as PR
from shroud.sources.tables import read_table

PROFILES = "profiles"
# Roles used by the access-control job.
ANALYST_ROLES = ["finance"]


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROFILES)


def hash_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """person_id replaced by its salted SHA-256 digest."""
    return PR.hash_column(_profiles(spark, base_dir), "person_id", DEFAULT_SALT)


def mask_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and addresses masked code point by code point."""
    return PR.mask_columns(_profiles(spark, base_dir), ["full_name", "address"])


def anonymize_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """SSN replaced by a 16-hex unsalted token that joins across tables."""
    return PR.anonymize_column(_profiles(spark, base_dir), "ssn")


def pseudonymize_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """A pseudonymized email column added next to the clear one."""
    return PR.pseudonymize_email(_profiles(spark, base_dir), "email")


def protect_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole privacy policy applied to every profile."""
    return PR.protect_profiles(_profiles(spark, base_dir))


def access_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles projected to the columns the finance role may see."""
    grants = read_table(spark, base_dir, "access_grants")
    return A.access_control(_profiles(spark, base_dir), grants, PROFILES, ANALYST_ROLES)


def role_visibility_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every role against every profiles column."""
    return A.role_visibility_matrix(
        _profiles(spark, base_dir).columns,
        read_table(spark, base_dir, "access_grants"),
        read_table(spark, base_dir, "role_members"),
        PROFILES,
    )


def user_visible_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's roles and visible profiles columns."""
    return A.user_visible_columns(
        _profiles(spark, base_dir).columns,
        read_table(spark, base_dir, "access_grants"),
        read_table(spark, base_dir, "role_members"),
        PROFILES,
    )


def email_domain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per email domain: profiles and distinct pseudonyms."""
    return PR.email_domain_summary(_profiles(spark, base_dir))


def token_collision_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email pseudonyms shared by different local parts across profiles and changes."""
    emails = (
        _profiles(spark, base_dir)
        .select("email")
        .unionByName(read_table(spark, base_dir, "profile_changes").select("email"))
    )
    return PR.token_collisions(emails)


def pii_column_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns of profiles, profile_changes and landing_records shaped like personal data."""
    scans = [
        PR.pii_column_scan(read_table(spark, base_dir, name), name)
        for name in (PROFILES, "profile_changes", "landing_records")
    ]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out
