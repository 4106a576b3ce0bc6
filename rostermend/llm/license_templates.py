"""License text templates for license scanning, written in ``llm.template_automaton`` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    markup: str


# Short phrases that indicate a license anywhere in a document.
PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_LICENSED_UNDER = """
    [[This <<work 1-3>> is]] {{licensed | licenced | released | distributed | available}} under
    [[the terms of]] [[ {{the | a | an}} ]]
"""
_LICENSE = "{{License | Licence}}"


def _creative_commons_template(short_name: str, full_name: str) -> Template:
    name_markup = "{{CC " + short_name + " | Creative Commons " + full_name + "}}"
    return Template(
        f"cc-{short_name}-4.0",
        f"{_LICENSED_UNDER} {name_markup} 4.0 [[International]] [[{_LICENSE}]]",
    )


def _gnu_template(label: str, variant: str, version: str) -> Template:
    return Template(
        label,
        f"""{_LICENSED_UNDER} GNU {variant} General Public {_LICENSE}
        [[as published by the Free Software Foundation]] [[either]] version {version}
        [[of the License]] [[or (at your option) any later version]]""",
    )


# The standard notices and grants of common public licenses, labelled by lower-case SPDX identifier.
NOTICES = (
    Template(
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache {_LICENSE}, [[Version]] 2.0 [[(the "License");
        you may not use this <<work 1-3>> except in compliance with the License]]""",
    ),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        <<work 1-3>> [[and associated documentation files]] (the <<name 1-3>>), to deal in the
        <<name 1-3>> without restriction""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted [[(subject to the limitations in the disclaimer below)]] provided that the
        following conditions are met""",
    ),
    Template(
        "bsd-3-clause",
        """Neither the {{name | names}} of <<holder 1-12>> nor the names of {{its | their}}
        contributors may be used to endorse or promote products derived from this <<work 1-3>>
        without specific prior written permission""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and [[or]] distribute this <<work 1-3>> for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        {{v. | version}} 2.0""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered <<work 1-3>> released into the public domain",
    ),
    Template(
        "cc0-1.0", f"{_LICENSED_UNDER} [[Creative Commons]] CC0 [[1.0]] [[Universal]]"
    ),
    _gnu_template("gpl-2.0", "", "2"),
    _gnu_template("gpl-3.0", "", "3"),
    _gnu_template("lgpl-2.1", "Lesser", "2.1"),
    _gnu_template("lgpl-3.0", "Lesser", "3"),
    _gnu_template("agpl-3.0", "Affero", "3"),
    _creative_commons_template("by", "Attribution"),
    _creative_commons_template("by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("by-nd", "Attribution-NoDerivatives"),
    _creative_commons_template("by-nc", "Attribution-NonCommercial"),
    _creative_commons_template("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
