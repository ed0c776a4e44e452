"""A chat template whose output can be parsed back losslessly.

A template is any function from a list of messages, each a dict of ``role`` and ``content``, to a string.
"""

import re
from collections.abc import Callable, Sequence

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

# Every special token contains "<", "[" or "|", so escaped text cannot form one, even combined with adjacent text.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "|": "&#124;"}
_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<asked>[^\[]*) \[/INST\]|<\|(?P<role>[^|]*)\|>(?P<said>[^<]*)</s>"
)


def bounded_look_back(n_turns: int) -> Callable[[Template], Template]:
    """Mark a template as append-only, with each turn's output depending only on it and the previous ``n_turns``.

    Long conversations can then be rendered in segments. At least one turn of look-back is needed to tell whether the
    conversation has already started.
    """
    if n_turns < 1:
        raise ValueError("a template looks back at least one turn")

    def decorator(template: Template) -> Template:
        template.look_back = n_turns
        return template

    return decorator


def escape(text: str) -> str:
    """Replace the characters reserved for special tokens with HTML entities."""
    for character, entity in _ENTITIES.items():
        text = text.replace(character, entity)
    return text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    for character, entity in reversed(_ENTITIES.items()):
        text = text.replace(entity, character)
    return text


@bounded_look_back(1)
def render_instructions(messages: Sequence[Message]) -> str:
    """Render ``<s>``, then ``[INST] text [/INST]`` for each user turn and ``<|role|>text</s>`` for other roles."""
    turns = (
        (escape(message["role"]), escape(message["content"])) for message in messages
    )
    return "<s>" + "".join(
        f"[INST] {text} [/INST]" if role == "user" else f"<|{role}|>{text}</s>"
        for role, text in turns
    )


def parse_instructions(formatted: str) -> list[Message]:
    """Parse messages from the output of ``render_instructions``, or from any segment of it made of complete turns."""
    turns = (
        (
            ("user", turn["asked"])
            if turn["role"] is None
            else (turn["role"], turn["said"])
        )
        for turn in _TURN_PATTERN.finditer(formatted)
    )
    return [{"role": unescape(role), "content": unescape(text)} for role, text in turns]
