"""Templates of common licence notices, by label. Square brackets mark key phrases."""

NOTICES = (
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), [to deal in the Software"
        " without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "apache-2",
        "Licensed under the [Apache License], Version [2.0] (the License); you may not use this"
        " file except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with"
        " or without fee is hereby granted], provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    ("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    (
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public"
        " License] as published by the Free Software Foundation; either [version 2] of the License",
    ),
    ("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    (
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public"
        " License] as published by the Free Software Foundation, either [version 3] of the License",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc0", "[CC0 1.0] Universal"),
    ("cc-by", "[CC BY 4.0]"),
    ("cc-by", "[Creative Commons Attribution 4.0] International"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("all-rights-reserved", "[All rights reserved]"),
)
