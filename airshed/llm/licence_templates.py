"""Default templates for the licence scanner."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A labelled licence text. A ``name`` must match word for word; a notice allows partial or fuzzy matches."""

    label: str
    text: str
    kind: str = "name"


# Phrases whose counts and positions are also reported separately.
BASE_PHRASES = (
    LicenceTemplate("cc-by", "cc by"),
    LicenceTemplate("gpl", "general public license"),
    LicenceTemplate("reserved", "all rights reserved"),
)

# Common names of public licences.
NAME_TEMPLATES = (
    LicenceTemplate("agpl", "Affero General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("bsd", "BSD License"),
    LicenceTemplate("cc-by", "Creative Commons Attribution"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("gfdl", "GNU Free Documentation License"),
    LicenceTemplate("lgpl", "Lesser General Public License"),
    LicenceTemplate("mit", "MIT License"),
    LicenceTemplate("mpl", "Mozilla Public License"),
)

# Grants and standard notices of public licences, as published.
_NOTICE_TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
NOTICE_TEMPLATES = tuple(
    LicenceTemplate(label, text, "notice") for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
