"""Validate required settings before a job starts."""


class MissingSettingsError(ValueError):
    """Raised when a job is started without its required settings."""


def require_settings(**settings: object) -> None:
    """Raise a single ``MissingSettingsError`` listing every setting that is ``None`` or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingsError(f"Missing settings: {', '.join(missing)}")
