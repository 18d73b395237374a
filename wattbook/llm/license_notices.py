"""Default patterns for the license scan, as (label, text) pairs. Matching ignores case and punctuation."""

# Phrases that identify a license wherever their words appear consecutively.
LICENSE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Creative Commons abbreviations mapped to full license names, and versions mapped to their jurisdiction suffix.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)

# Excerpts from published license texts and notices, plus common one-line license statements.
LICENSE_TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (f"cc-{abbreviation.lower()}", text)
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items()
        for text in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version} {jurisdiction} License",
        )
    ),
    *(
        (label, text)
        for label, name, version in _GNU_LICENSES
        for text in (
            f"{name}, version {version}",
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later "
            "version.",
        )
    ),
)
