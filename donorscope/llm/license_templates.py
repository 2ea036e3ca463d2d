"""Texts of common licences and of the notices that refer to them."""

from importlib.resources import files

#: Licence identifier and form of the notice -> its text.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "Rights reserved": "All rights reserved.",
}

_GNU = {"GPL": ("", ("1.0", "2.0", "3.0")), "LGPL": ("Library ", ("2.0",)), "LGPL ": ("Lesser ", ("2.1", "3.0")), "AGPL": ("Affero ", ("3.0",))}
for _name, (_kind, _versions) in _GNU.items():
    for _version in _versions:
        _id, _number = f"{_name.strip()}-{_version}", _version.removesuffix(".0")
        _license = f"GNU {_kind}General Public License"
        _grant = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_license} as published by the Free Software Foundation"
        TEMPLATES |= {
            _id: f"This work is licensed under the {_license}, version {_number}.",
            f"{_id} header": f"{_grant}, either version {_number} of the License, or (at your option) any later version.",
            f"{_id} only header": f"{_grant}, version {_number} of the License."}

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _name, _kind in _CREATIVE_COMMONS.items():
    for _version, _area in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        TEMPLATES |= {f"CC-{_name}-{_version}": f"Licensed under CC {_name} {_version}.",
                      f"CC-{_name}-{_version} notice": f"This work is licensed under a Creative Commons {_kind} {_version} {_area} License."}

TEMPLATES["BSD conditions"] = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:")
TEMPLATES |= {f"{_file.name.removesuffix('.txt')} text": _file.read_text("utf-8")
              for _file in files("donorscope.llm").joinpath("license_texts").iterdir() if _file.name.endswith(".txt")}
