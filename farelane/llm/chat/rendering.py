"""Render repaired turns as text and track character spans for loss masking."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from farelane.llm.chat.repair import RepairPlan


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    trained_role: str = "assistant"


@dataclass
class Transcript:
    """Buffer that accumulates rendered text, message ``roles`` and the trained role's character spans."""

    template: ChatTemplate
    message_is_open: bool
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    roles: list[str] = field(default_factory=list)
    trained_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def open_message(self, role: str) -> None:
        self.close_message()
        self.write(self.template.opening.replace("{role}", role))
        self.roles.append(role)
        self.message_is_open = True

    def close_message(self) -> None:
        if self.message_is_open:
            self.write(self.template.closing)
        self.message_is_open = False


def render(
    texts: Sequence[str],
    plan: RepairPlan,
    template: ChatTemplate,
    is_first: bool,
    is_last: bool,
) -> Transcript:
    """Render one conversation part. The final message stays open unless ``is_last``, so parts can be concatenated."""
    transcript = Transcript(template, message_is_open=not is_first)
    for text, edit in zip(texts, plan.moves, strict=True):
        if edit.merged:
            transcript.write(template.joiner)
        else:
            for role in (*edit.inserted, edit.role):
                transcript.open_message(role)
        if text and edit.role == template.trained_role:
            transcript.trained_spans.append(
                (transcript.length, transcript.length + len(text))
            )
        transcript.write(text)
    for role in plan.closing:
        transcript.open_message(role)
    if is_last:
        transcript.close_message()
    return transcript
