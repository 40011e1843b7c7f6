"""Default notice templates for licence scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label, its notice text and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps licence names, matched anywhere in a text, to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard opening text and one-line notices of common public licences.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("Identifier MIT",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("Apache",)
    ),
    LicenseTemplate(
        "apache", "SPDX-License-Identifier: Apache-2.0", ("Identifier Apache",)
    ),
    LicenseTemplate(
        "gpl",
        "This work is licensed under the GNU General Public License, version 3",
        ("GNU General Public",),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        ("GNU General Public",),
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", ("Identifier GPL",)),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public",),
    ),
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("CC BY 4",)),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution 4.0 International", ("Attribution 4",)
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution ShareAlike",),
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY NC",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution NonCommercial",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0",)),
    LicenseTemplate("proprietary", "All rights reserved", ("All rights reserved",)),
)
