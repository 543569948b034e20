"""Templates for common licence notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A notice template for the licence ``label``.

    A match requires at least the ``coverage`` fraction of the template's words, in order, and every
    key phrase verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    coverage: float = 0.75

    @classmethod
    def exact(cls, label: str, phrase: str) -> "Notice":
        """Create a notice that requires an exact phrase match."""
        return cls(label, phrase, (phrase,), 1.0)


# Unversioned names of four licence families.
LICENSE_NAMES = (
    Notice.exact("gpl", "GNU General Public License"),
    Notice.exact("apache", "Apache License"),
    Notice.exact("cc-by", "CC BY"),
    Notice.exact("mit", "MIT License"),
)

# Creative Commons Attribution variants, keyed by code.
_CREATIVE_COMMONS = {
    "sa": "ShareAlike",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# GNU licence names and versions, keyed by label.
_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}


def _gnu_notices(label: str, name: str, version: str) -> tuple[Notice, Notice]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return (
        Notice(label, header, (name, f"version {version}")),
        Notice(
            label,
            f"under the {name}, version {version}",
            (f"{name}, version {version}",),
        ),
    )


def _creative_commons_notices(code: str, name: str) -> tuple[Notice, Notice]:
    label = f"cc-by-{code}"
    title = f"Creative Commons Attribution-{name}"
    return (
        Notice(
            label, f"licensed under a {title} 4.0 International License", (title,), 0.6
        ),
        Notice(label, f"licensed under {label} 4.0", (label,), 0.7),
    )


# Standard headers and opening sentences of widely used licences.
NOTICES = (
    *(
        notice
        for label, name_version in _GNU.items()
        for notice in _gnu_notices(label, *name_version)
    ),
    *(
        notice
        for variant in _CREATIVE_COMMONS.items()
        for notice in _creative_commons_notices(*variant)
    ),
    Notice(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
        0.6,
    ),
    Notice.exact("cc0-1.0", "CC0 1.0"),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
        0.6,
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice.exact("all-rights-reserved", "All rights reserved"),
)
