"""Licence notice templates used to identify a file's licence."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice's label and text, and the key phrases that every match must contain.

    If there are no key phrases, the full text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that indicate licensing terms wherever they appear in a file.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# The published text of each licence's standard notice or grant, labelled by SPDX identifier.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_PHRASES = ("redistribution and use in source and binary forms", "must reproduce")
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License"""
_GNU_LICENSES = (
    ("agpl-3.0", "GNU Affero General Public License", "3"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-sa", "Attribution-ShareAlike"),
)

NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS, _BSD_PHRASES),
    LicenseTemplate(
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT,
        (*_BSD_PHRASES, "endorse or promote"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee", "in all copies"),
    ),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(
            label,
            wording.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
        for wording in (_GNU_NOTICE, "{name}, version {version}")
    ),
    *(
        LicenseTemplate(f"cc-{code}-{version}", f"{wording} {version}")
        for code, name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for wording in (f"CC {code}", f"Creative Commons {name}")
    ),
)
