"""Default license notices for the license scan."""

# Standard text and common names of public licenses, keyed by SPDX identifier where one exists.
NOTICES = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "Free Software Foundation; either version 2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "Free Software Foundation, either version 3",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL": ("GNU Affero General Public License",),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "All-Rights-Reserved": ("All rights reserved",),
}
