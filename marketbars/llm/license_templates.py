"""Default phrases and templates for the license scan."""

# Maps each phrase to its license label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each label to the license's names and distinctive excerpts from its standard notice.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero"],
    "gpl": ["GNU General Public License", "SPDX-License-Identifier: GPL"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "reserved": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
