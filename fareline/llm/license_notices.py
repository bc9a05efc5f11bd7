"""Texts that teach the licence classifier: names and notices per family, sentence forms, and look-alikes."""

from __future__ import annotations

# What the licences of each family are called.
NAMES: dict[str, list[str]] = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache License", "Apache Software License", "ASL 2.0"],
    "mit": ["MIT License", "MIT", "MIT licence", "Expat License", "MIT/X11 license"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause", "BSD", "New BSD License", "Simplified BSD License", "BSD-style license"],
    "gpl": [
        "GNU General Public License", "GNU General Public License v3.0", "GNU General Public License, version 2", "GNU GPL", "GPL", "GPLv2", "GPLv3",
        "GPL-2.0-only", "GPL-3.0-or-later", "GPL version 3",
    ],
    "lgpl": [
        "GNU Lesser General Public License", "GNU Lesser General Public License v2.1", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3",
        "LGPL-2.1-or-later", "LGPL version 2.1",
    ],
    "agpl": ["GNU Affero General Public License", "GNU Affero General Public License v3.0", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0-or-later", "Affero GPL"],
    "mpl": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL", "MPL 2.0", "MPL-2.0", "MPLv2"],
    "cc-by": [
        "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License", "Creative Commons Attribution 3.0",
        "CC BY 4.0", "CC BY", "CC-BY-4.0", "CC-BY 3.0",
    ],
    "cc-by-sa": [
        "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution Share Alike 3.0", "CC BY-SA 4.0", "CC BY-SA", "CC-BY-SA-4.0", "CC-BY-SA 3.0",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution Non-Commercial 3.0", "CC BY-NC 4.0", "CC BY-NC", "CC-BY-NC-4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "CC0-1.0", "Unlicense", "Creative Commons Zero", "public domain dedication"],
}

# Licences of other families, which the classifier must not take for a known one.
OTHER_NAMES: list[str] = [
    "Eclipse Public License 2.0", "EPL-2.0", "Artistic License 2.0", "zlib License", "ISC License", "Boost Software License 1.0",
    "European Union Public Licence", "SIL Open Font License", "Open Database License", "Common Development and Distribution License",
    "Microsoft Public License", "Python Software Foundation License", "Business Source License 1.1", "terms of service", "franchise agreement",
]

# Sentences that put something under a licence.
DECLARING: list[str] = [
    "{0}", "License: {0}", "Licence: {0}.", "License :: OSI Approved :: {0}", "SPDX-License-Identifier: {0}", "license = \"{0}\"",
    "Licensed under the {0}.", "Licensed under {0}.", "Released under the {0}.", "Released under {0}.", "Distributed under the {0}.",
    "Distributed under {0}.", "Published under the {0}.", "Available under the {0}.", "This project is licensed under the {0}.",
    "This project is licensed under the terms of the {0}.", "This work is licensed under a {0}.", "This library is released under the {0}.",
    "This software is distributed under the terms of the {0}.", "The code is available under the {0}, see LICENSE.",
    "All code in this repository is covered by the {0}.", "Text is available under the {0}; additional terms may apply.",
    "You may use, copy and modify this file under the terms of the {0}.", "Use of this source code is governed by the {0}.",
    "It is free software, and may be redistributed under the terms specified in the {0}.", "See the {0} for more details.",
    "Except where otherwise noted, content on this site is licensed under a {0}.", "Subject to the terms of the {0}.",
    "Copyright 2021 the authors. Licensed under the {0}.", "Copyright (c) 2019 the contributors, {0}.", "Dual licensed: {0}.",
    "You should have received a copy of the {0} along with this program.", "Images and documentation: {0}.", "The data set is shared under {0}.",
]

# Sentences that only speak about a licence.
MENTIONING: list[str] = [
    "The {0} is shorter than the {1}.", "The {0} and the {1} differ in what they ask of users.", "Is the {0} compatible with the {1}?",
    "Many projects moved from the {0} to the {1} that year.", "Unlike the {0}, the {1} asks for changes to be shared.",
    "She wrote a history of the {0}.", "Lawyers still argue about what the {0} means.", "We compared the {0} with the {1} in class.",
    "The talk explained why companies avoid the {0}.", "He asked whether the {0} would have been a better choice.",
    "Critics say that the {0} is too long to read.", "The first version of the {0} appeared decades ago.",
    "Which should I choose, {0} or {1}?", "The court had to decide if the {0} is a contract.", "Most developers prefer the {0} over the {1}.",
    "An article about the {0} was published in the journal.", "Nobody at the meeting had read the {0}.", "Code under the {0} cannot be mixed with {1} code.",
]

# Notices in words of their own, and passages of the licences' texts.
NOTICES: dict[str, list[str]] = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Distributed under GPLv3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "Distributed under LGPL v2.1 or later.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "Distributed under AGPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Distributed under MPL 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution license.",
        "To view a copy of this license, visit https://creativecommons.org/licenses/by/4.0/",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "To view a copy of this license, visit https://creativecommons.org/licenses/by-sa/4.0/",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "To view a copy of this license, visit https://creativecommons.org/licenses/by-nc/4.0/",
    ],
    "public-domain": [
        "This work has been released into the public domain.",
        "Licensed under CC0 1.0 Universal, a public domain dedication.",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, for any purpose; it is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "The author disclaims copyright to this source code and places it in the public domain.",
        "No rights reserved.",
    ],
    "proprietary": [
        "All rights reserved. No part of this publication may be reproduced without written permission.",
        "This software is proprietary and confidential; unauthorized copying is prohibited.",
        "Copyright by the publisher. All rights reserved.",
        "All rights reserved.",
        "Copyright 2020 Example Company. All rights reserved.",
        "This file is confidential and proprietary; do not copy or distribute it without written permission.",
        "Proprietary software: unauthorized use, copying or distribution is strictly prohibited.",
        "No part of this document may be copied, stored or transmitted in any form without prior written consent of the copyright owner.",
        "License: Proprietary",
    ],
}

# Sentences with the same words that license nothing, or name no known family.
LOOK_ALIKES: list[str] = [
    "He lost his driving license on the way to the public library.",
    "The driver had no license and the car was not his.",
    "Licensed under the terms that both parties signed last year.",
    "This work is licensed under an agreement with the museum.",
    "A fishing license costs more in the summer.",
    "The council may license street vendors under the new rules.",
    "Students at MIT released a new study this week.",
    "The Apache helicopter landed near the village.",
    "Artistic license lets the author move the battle by a year.",
    "Mozilla was the name of a friendly lizard.",
    "The general public is invited to the opening.",
    "His permission was granted after a long talk.",
    "The software was free of charge for a month.",
    "Creative people share their common rooms.",
    "The copyright dispute went to court and the rights stayed with the family.",
    "The restaurant is licensed to sell wine.",
    "She works under version three of the contract.",
    "The land passed into public hands, a domain of the crown.",
    "Redistribution of wealth was the topic of the evening.",
    "The licence plate was found in the river.",
    "Copyright lasts for seventy years after the death of the author.",
    "The museum holds the copyright of the photographs.",
    "The report is confidential until Monday.",
    "Proprietary formats made the old archive hard to read.",
    "All rights come with duties, and both are reserved for members.",
    "Old songs in the public domain were played all night.",
    "The song entered the public domain last year.",
    "Die Lizenz kam mit der Post, und das Copyright blieb beim Verlag.",
    "Er fuhr ohne license und mit zwei Freunden nach Hause.",
    "La licence du bar a été retirée par la ville.",
    "See the license agreement of your insurer for details.",
    "His licence was renewed under the new rules.",
    "The software license costs ten euros a month.",
]
