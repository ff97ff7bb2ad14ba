"""Default phrases and notice templates for license detection."""

# (phrase, label) pairs. A phrase matches only if its words appear consecutively.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# (template, label) pairs, taken from the standard notices of public licenses.
TEMPLATES = (
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the MIT License", "mit"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "mit",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "bsd",
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "isc",
    ),
    ("Licensed under the GNU General Public License, version 2", "gpl-2.0"),
    ("Licensed under the GNU General Public License, version 3", "gpl-3.0"),
    (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation",
        "gnu-copyleft",
    ),
    ("GNU Lesser General Public License", "lgpl"),
    ("GNU Affero General Public License", "agpl"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "mpl",
    ),
    (
        "This is free and unencumbered software released into the public domain",
        "unlicense",
    ),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY-ND 4.0", "cc-by-nd"),
    ("Licensed under a Creative Commons Attribution License", "cc-by"),
    ("Creative Commons Attribution-NonCommercial License", "cc-by-nc"),
    ("Creative Commons Attribution-ShareAlike License", "cc-by-sa"),
    ("CC0 1.0 Universal Public Domain Dedication", "cc0"),
    ("All rights reserved", "reserved"),
    (
        "No part of this publication may be reproduced without the prior written permission",
        "reserved",
    ),
)
