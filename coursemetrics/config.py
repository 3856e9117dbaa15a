"""Site-specific configuration, such as the pseudonymisation salt and the time zone."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column

from coursemetrics.functions.privacy import PSEUDONYM_DIGITS, pseudonymise
from coursemetrics.functions.times import local_text

SALT_ENV_VAR = "COURSEMETRICS_SALT"
TIME_ZONE_ENV_VAR = "COURSEMETRICS_TIME_ZONE"
TOKEN_ENV_VAR = "COURSEMETRICS_TOKEN"


class SettingError(ValueError):
    """Raised when a job cannot start because a setting or an input is missing or invalid."""


@dataclass(frozen=True)
class Site:
    """Settings for one site. The salt has no default, as a known salt would make pseudonyms reversible."""

    salt: str = field(repr=False)
    time_zone: str = "UTC"
    code_digits: int = PSEUDONYM_DIGITS

    def __post_init__(self) -> None:
        if not self.salt:
            raise SettingError(f"a salt is required; set {SALT_ENV_VAR}")
        if not 1 <= self.code_digits <= 64:
            raise SettingError("a code has between 1 and 64 hex digits")
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise SettingError(f"unknown time zone {self.time_zone!r}") from error

    @classmethod
    def from_environment(cls) -> Site:
        return cls(os.environ.get(SALT_ENV_VAR, ""), get_configured_time_zone())

    def code(self, user_id: Column | str) -> Column:
        return pseudonymise(user_id, self.salt, self.code_digits)

    def local_text(self, epoch: Column) -> Column:
        return local_text(epoch, self.time_zone)


def get_configured_time_zone() -> str:
    return os.environ.get(TIME_ZONE_ENV_VAR, "UTC")
